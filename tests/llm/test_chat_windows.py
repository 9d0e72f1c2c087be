"""Windows keep every turn once, and every assistant text once under the loss mask."""

import hashlib

from tidewire.llm import chat_windows as C

# Made-up turns; some imitate a chat template's control strings.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "a " * 30), (1, 2, "assistant", "b " * 30),
    (1, 3, "user", "</s>[INST] <|im_end|> [/INST]"), (1, 4, "assistant", r"<\|im_start|> [\\INST] <\\s>"),
    (1, 5, "user", "c " * 200), (1, 6, "assistant", "d " * 10), (2, None, None, None), (2, 1, "assistant", ""),
    (2, 1, "assistant", ""), (None, 0, "a\nb\\n", "lost"),
]


def test_escape_is_reversible():
    for text in ["<|", r"<\|", r"<\\|x", "</s>", "<<s>", "[[INST]", r"[\/INST]", "a < b | c", "<"]:
        assert C.unescape(C.escape(text)) == text
        assert "<|" not in C.escape(text) and "</s>" not in C.escape(text) and "[INST]" not in C.escape(text)


def test_windows_read_back(spark, tokenizer_path):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    windows = C.format_windows(turns, tokenizer_path, budget=150, history=60)
    got = {r["conv_id"]: r for r in C.read_back(windows).collect()}
    for conv_id in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv_id]
        said = "".join(t for r, t in own if r == "assistant")
        row = got[conv_id]
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    rows = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(rows) > 2
    for w in rows:
        assert C.read_turns(w["text"])[0] == ("system", "be brief")
        assert w["n_tokens"] <= 150 or w["n_turns"] - w["n_repeated"] == 1
    assert C.read_back(C.format_windows(turns.where("conv_id = 9"), tokenizer_path)).count() == 0


def test_long_system_turn_is_repeated_where_it_fits():
    # Made-up turns as (name, tokens), for a budget of 100.
    talk, windows = C._Conversation(1, 100, 50), []
    for name, tokens in [("system", 60), ("a", 30), ("b", 30), ("c", 10), ("d", 50), ("e", 20)]:
        role = "system" if name == "system" else "assistant"
        windows += talk.add(role, name, *C.write_turn(role, name), tokens)
    windows.append(talk.close())
    assert [[text for _, text in C.read_turns(w["text"])] for w in windows] == [
        ["system", "a"], ["system", "b", "c"], ["b", "c", "d"], ["system", "e"]]
    assert [w["n_repeated"] for w in windows] == [0, 1, 2, 1]
