"""Chat windows read back against the turns they were made from; all turns are made up for the tests."""

import base64
import hashlib
import random

import tiktoken

from episcope.llm.byte_bpe import default_ranks_path
from episcope.llm.chat_format import BUDGET, END, TURN, format_windows, read_back

CONTROL = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>", "\\", "<\\|end|>", "<<SYS>>", "\\n$1", "é 😀", "<|end|>", "\n"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_come_back(spark):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant"]) if t else "system", " ".join(rng.choices(["word", *CONTROL], k=rng.randrange(400))))
            for c in range(12) for t in range(rng.randrange(1, 30))]
    rows += [(50, 0, None, None), (50, None, "assistant", "null turn"), (50, 1, "assistant", ""), (50, 1, "assistant", ""),
             (51, 5, "assistant", "x " * 5000), (51, 900, "a<|text|>b", "far"), (None, 0, "assistant", "no id"), (52, 0, "system", "s")]
    chats = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, window string")
    got = {r.conv_id: r for r in read_back(format_windows(chats)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        loss = "".join(t or "" for _, _, role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    assert read_back(format_windows(chats.limit(0))).count() == 0


def test_windows_keep_the_system_turn_and_some_history(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, t, "user" if t % 2 else "assistant", f"turn {t} " + "w " * 80) for t in range(1, 40)]
    windows = sorted(format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect(),
                     key=lambda w: w.window)
    assert len(windows) > 3
    for w in windows:
        assert w.text.startswith(f"{TURN}system<|text|>be brief{END}")
        assert w.text.count("w ") <= BUDGET
        assert all("turn" in w.text[s.start:s.end] and END not in w.text[s.start:s.end] for s in w.loss)
    assert all(w.n_repeated > 1 for w in windows[1:])


def test_a_long_conversation_is_never_one_value(spark, scratch):
    rows = [(c, t, "assistant" if t % 2 else "user", f"turn {t} " + "w " * 300) for c in (1, 2) for t in range(60)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    format_windows(chats).write.parquet(f"{scratch}/windows")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")  # conversations go over many batches
    try:
        read = read_back(spark.read.parquet(f"{scratch}/windows"))
        assert "collect_list" not in read._jdf.queryExecution().toString()
        got = {r.conv_id: (r.n_turns, r.turns_sha256) for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = (60, sha("".join(f"{role}\n{text}\n" for c, _, role, text in rows if c == 1)))
    assert got == {1: want, 2: want}


# Made-up turns in many scripts, with code, numbers and signs.
SCRIPTS = ["the cat sat on the mat and looked at it ", "天地玄黃宇宙洪荒", "नमस्ते दुनिया ", "مرحبا بالعالم ", "Привет, мир! ", "안녕하세요 ",
           "😀👩‍👩‍👧 ", "if (x[i] != 0x1F) {\n\t\treturn\n}\n", "3141592653 ", "THE CAT\n\n\n   ", "thedthendtiing ouereahe ", "</s>[INST]\\"]


def test_windows_keep_to_their_budget_in_every_script(spark):
    with open(default_ranks_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    tokenizer = tiktoken.Encoding("test", pat_str=words, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    rows = [(c, t, "system" if t == 0 and c % 2 else ["user", "assistant"][t % 2], text * max(1, rng.randrange(400) // len(text.encode())))
            for c, text in enumerate(SCRIPTS * 2) for t in range(30)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    sizes = [len(tokenizer.encode_ordinary(w.text)) for w in windows]
    assert max(sizes) <= BUDGET and max(sizes) > BUDGET // 2


def test_a_long_turn_leaves_history_out(spark):
    rows = [(1, t, "user", "?! " * (280 if t == 5 else 20)) for t in range(9)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert max(len(w.text.encode()) - w.text.count(" ?") for w in windows) <= BUDGET
