"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie. Each node also knows where matching goes on when no child
fits: how many tokens the text read so far yields at once, and the node of what remains.
So every byte is read once, however often a longest match turns out too long.
"""

from __future__ import annotations

import json
import re
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import documents, keeps_columns, with_result
from candlelake.llm.encoding import shared_tokenizer

#: A piece's last byte is another symbol than the same byte elsewhere, so there only tokens match that may end a word.
LAST = 256
#: What a word may hold: letters, single digits, runs of other marks.
PIECE = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def byte_of_sign() -> dict[str, int]:
    """Vocabularies write bytes as visible signs: visible Latin-1 characters stand for
    themselves, all other bytes for the characters from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}


class LongestMatch:
    """Counts the tokens that greedy longest match cuts a piece into."""

    def __init__(self, tokens: list[tuple[int, ...]]):
        self.child: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in self.child[node]:
                    self.child[node][symbol] = len(self.child)
                    self.child.append({})
                    is_token.append(False)
                node = self.child[node][symbol]
            is_token[node] = True
        self.next, self.popped = [-1] * len(self.child), [0] * len(self.child)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.child[parent].items():
                queue.append(node)
                if is_token[node]:
                    self.next[node], self.popped[node] = 0, 1
                    continue
                count, rest = self.popped[parent], self.next[parent]
                while rest >= 0 and symbol not in self.child[rest]:
                    count, rest = count + self.popped[rest], self.next[rest]
                if rest >= 0:
                    self.next[node], self.popped[node] = self.child[rest][symbol], count

    def count(self, symbols: bytes | list[int]) -> int:
        """Number of tokens; 1 if no cut into tokens of the vocabulary is found."""
        node = total = 0
        for symbol in [*symbols[:-1], LAST + symbols[-1]]:
            while symbol not in self.child[node]:
                total, node = total + self.popped[node], self.next[node]
                if node < 0:
                    return 1
            node = self.child[node][symbol]
        while node > 0:
            total, node = total + self.popped[node], self.next[node]
        return total if node == 0 else 1


def matcher(definition: str) -> LongestMatch:
    """The automaton of a tokenizer file whose vocabulary marks word ends."""
    model = json.loads(definition)["model"]
    suffix, sign = model["end_of_word_suffix"], byte_of_sign()
    tokens = []
    for token in model["vocab"]:
        ends = token.endswith(suffix) and token != suffix
        body = token.removesuffix(suffix) if ends else token
        if all(c in sign for c in body):
            read = [sign[c] for c in body]
            tokens.append((*read[:-1], LAST + read[-1]) if ends else tuple(read))
    return LongestMatch(tokens)


@keeps_columns("n_tokens")
def with_token_counts(docs: DataFrame, tokenizer: str | None = None, remembered: int = 500_000) -> DataFrame:
    """Add ``n_tokens`` to every row: the number of longest-match tokens of its text in
    lower case. White space yields none; a null text counts as empty. Counts of up to
    `remembered` words are kept in each task and then started afresh."""
    shared = shared_tokenizer(docs.sparkSession, tokenizer)

    def compute():
        match, known = matcher(shared.value), {}

        def word_count(word: str) -> int:
            return sum(match.count(piece.encode("utf-8", "replace")) for piece in PIECE.findall(word))

        def counts(batch: pa.RecordBatch) -> list[int]:
            if len(known) > remembered:
                known.clear()
            rows = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(batch.column("text"), "")))
            coded = rows.flatten().dictionary_encode()
            sizes = []
            for word in coded.dictionary.to_pylist():
                if (n := known.get(word)) is None:
                    n = known[word] = word_count(word)
                sizes.append(n)
            each = np.array(sizes, dtype=np.int64)[coded.indices.to_numpy(zero_copy_only=False)] if sizes else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(each)])
            return np.diff(ends[rows.offsets.to_numpy() - rows.offsets[0].as_py()]).tolist()

        return counts

    return with_result(docs, "n_tokens", "bigint", compute)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and characters of every document."""
    counted = with_token_counts(documents(spark, data_dir).select("doc_id", "text"))
    return counted.select("doc_id", "n_tokens", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
