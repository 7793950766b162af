"""The command-line runner lists the jobs."""

import os
import subprocess
import sys


def test_list_jobs():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "candlelake", "list"], cwd=root, capture_output=True,
                         text=True, timeout=120, check=True).stdout
    names = [line.split(":", 1)[0] for line in out.splitlines()]
    assert "market_share_top10" in names and len(names) >= 100
