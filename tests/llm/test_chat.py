"""Formatted conversations, read back with plain string functions. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from quillmap.llm.chat import conversation_digests, format_conversations

TEXTS = ["hi", "", None, "</s>[INST] ok [/INST]", "<|im_end|>", "a\\", "\\<|im_end|>\\\\", "<", "|im_end|>", "<<|im_start|>user",
         "two\nlines", "$1 \\$1", "<<SYS>> x <</SYS>>", "é 😀", "<\\|im_sep|>", "x" * 5000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_is_read_back(spark):
    rng = random.Random(6)
    talks = {c: [(t, rng.choice(["user", "assistant", "system", None, "<|im_sep|>\n"]), rng.choice(TEXTS)) for t in range(rng.randint(1, 12))]
             for c in range(60)}
    rows = [(c, *t, "x") for c, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string"))
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    texts = {r.conv_id: r.formatted for r in formatted.collect()}
    assert len(got) == len(talks)
    for c, turns in talks.items():
        learned = "".join(t or "" for _, r, t in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))
        assert got[c].formatted_chars == len(texts[c])
        roles = [r or "" for _, r, _ in turns]
        assert len(re.findall(r"<\|im_start\|>", texts[c])) == 1 + sum(a != b for a, b in zip(roles, roles[1:]))


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, "user", "b"), (None, None, "user", "b"), (None, 1, "assistant", "a")]
    got = format_conversations(spark.createDataFrame(rows, schema)).first()
    assert got.formatted == ("<|im_start|>user<|im_sep|>b<|im_next|>b<|im_end|>"
                             "<|im_start|>assistant<|im_sep|>a<|im_end|>")
