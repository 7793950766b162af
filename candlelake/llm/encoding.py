"""Fast whole-text encoding for tokenizers whose tokens never cross white space.

A corpus repeats its words, so each distinct word is encoded once by the tokenizers
library and then looked up. The ids equal those of encoding the whole text in one call.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

WORD_TOKENIZER = "word_bpe_49k.json"
# ASCII marks that end a word, without the apostrophe, which may bind to letters.
LAST_MARKS = r"""([a-zÀ-ÖØ-öø-ÿ])([!"#$%&()*+,\-./:;=?@\[\\\]^_`{}~]+)([ \n]|$)"""
# Latin letters that lower-casing maps one to one.
LATIN = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(path: str | None = None) -> str:
    """The given tokenizer file, or the word tokenizer in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def shared_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's definition (a few MB) for every worker; only the driver reads the file."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    `definition` must describe a BPE tokenizer that lower-cases, drops white space, parts
    letters from marks, and gives the last token of each piece an end-of-word suffix.
    Encoded words are kept in two generations of at most about `max_words` each: when the
    younger is full, it replaces the older, and words still in use move up again.
    """

    def __init__(self, definition: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        suffix = parts["model"]["end_of_word_suffix"]
        if not suffix:
            raise ValueError("the tokenizer does not mark word ends")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, i in parts["model"]["vocab"].items():
            self.ends[i] = token.endswith(suffix)
        # The same model without the steps that change nothing in lower-case Latin words.
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.plain = Tokenizer.from_str(json.dumps(parts | {
            "normalizer": None, "added_tokens": [],
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, to_bytes]}}))
        self.max_words = max_words
        self.words: dict[str, bytes] = {"": b""}
        self.old_words: dict[str, bytes] = {}
        self.special = [t["content"].lower() for t in parts["added_tokens"]]

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words: Latin ones together, cutting the ids where words end."""
        if len(self.words) > self.max_words:
            self.old_words, self.words = self.words, {"": b""}
        latin = []
        for word in words:
            if (old := self.old_words.get(word)) is not None:
                self.words[word] = old
            elif LATIN.fullmatch(word):
                latin.append(word)
            else:
                self.words[word] = self._whole(word)
        for low in range(0, len(latin), 200):
            some = latin[low:low + 200]
            ids = np.array(self.plain.encode(" ".join(some).lower(), add_special_tokens=False).ids, dtype="<u4")
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist(), strict=True):
                self.words[word] = raw[start:end]
                start = end

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, null counting as empty."""
        texts = pc.fill_null(texts, "")
        # A capital with an accent of its own may compose differently in lower case.
        lower = pc.if_else(pc.match_substring_regex(texts, r"[A-Z]\pM"), texts, pc.ascii_lower(texts))
        spaced = pc.replace_substring(pc.replace_substring_regex(lower, LAST_MARKS, r"\1 \2\3"), "\n", " ")
        rows = pc.split_pattern(spaced, " ")
        coded = rows.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        found = list(map(self.words.get, distinct))
        if None in found:
            self._learn([word for word, ids in zip(distinct, found) if ids is None])
            found = [self.words[word] if ids is None else ids for word, ids in zip(distinct, found)]
        # Gather each word's ids in the order of the texts.
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        at, which = np.cumsum(sizes) - sizes, coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        take = np.repeat(at[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])
        raw = np.frombuffer(b"".join(found), dtype="<u4")[take].tobytes()
        cuts = (ends[rows.offsets.to_numpy() - rows.offsets[0].as_py()] * 4).tolist()
        out = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        for special in self.special:  # a special token's text is found before case and marks are
            for i in np.flatnonzero(pc.match_substring(pc.ascii_lower(texts), special).to_numpy(zero_copy_only=False)).tolist():
                out[i] = self._whole(texts[i].as_py())
        return out
