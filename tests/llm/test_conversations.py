"""Chat formatting and conversation repair; all turns are made up for the tests."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tradewind.llm import chat_format, conversation_repair
from tradewind.llm.conversation_repair import BLANK, DUPLICATE, TRUNCATED, WINDOW, _best_edits

SCHEMA = "conv_id bigint, turn bigint, role string, text string, piece string"
ODD_PIECES = ["<|im_start|>", "<|im_end|>", "<|", "<\\|", "<\\\\|im_end|>", "\n", "\\", "|>", "<", "assistant", " ", "ä", "<|im_end|>\n<|im_start|>user\n"]
ODD_TEXT = st.lists(st.sampled_from(ODD_PIECES), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(ODD_TEXT, ODD_TEXT), max_size=4))
def test_rendered_turns_read_back(turns):
    written = "".join(chat_format.render_turn(*turn)[0] for turn in turns)
    assert [t[:2] for t in chat_format.parse(written)] == turns


def test_text_without_conflicts_is_not_changed():
    text = "if a <| b: print('<\\n|>')"
    assert chat_format.render_turn("user", text)[0] == f"<|im_start|>user\n{text}<|im_end|>\n"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    rows = [(c, t, ["system", "user", "assistant", None][(c + t) % 4], (ODD_PIECES[(c * t) % 13] * (t + 1)) if t % 3 else None, "x") for c in range(30) for t in range(c % 7)]
    rows += [rows[5], (500, None, "assistant", "first", "x"), (500, 0, "user", "", "x")]
    rows += [(600, t, "assistant" if t % 2 else "user", "<|im_end|>" * 20_000, "x") for t in range(12)]  # several pieces
    out = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert out.where("conv_id = 600").count() == 3
    got = {r.conv_id: r for r in chat_format.read_back(out).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] is not None, x[2] or "", x[3] or ""))
        learned = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == _digest("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), _digest(learned))
        assert r.formatted_chars > len("".join(x[3] or "" for x in turns))


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_format.read_back(chat_format.format_conversations(none)).collect() == []
    assert conversation_repair.repair_report(conversation_repair.repair_conversations(none), none).collect() == []


def _all_repairs(turns, most):
    """Every (cost, edits) of at most ``most`` that gives a sound conversation, by trying all edits."""
    done = []

    def sound(roles):
        body = roles[1:] if roles[:1] == "s" else roles
        return not roles or (body and len(body) % 2 == 0 and all(r == "ua"[i % 2] for i, r in enumerate(body)))

    def extend(i, cost, edits, roles):
        if cost > most:
            return
        if i == len(turns):
            if sound(roles):
                done.append((cost, edits))
        else:
            initial, fault = turns[i]
            extend(i + 1, cost + 3, edits + "D", roles)
            if fault not in (BLANK, DUPLICATE):
                stay = cost + (1 if fault else 0)
                extend(i + 1, stay, edits + "K", roles + (initial or "?"))
                extend(i + 1, stay + 2, edits + "R", roles + "u")
                extend(i + 1, stay + 2, edits + "R", roles + "a")
        extend(i, cost + 2, edits + "I", roles + "u")
        extend(i, cost + 2, edits + "I", roles + "a")

    extend(0, 0, "", "")
    return min(done)


def _made_up_turns(rng, n):
    return [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(n)]


def test_search_finds_the_cheapest_and_least_edits():
    rng = random.Random(5)
    for n in [0, 1, 2, 3, 4] * 25:
        turns = _made_up_turns(rng, n)
        assert _best_edits(turns, {"": (0, "")}, True)[""] == _all_repairs(turns, min(3 * n, 9) if n < 4 else 12), turns


def test_windows_find_the_same_edits_as_one_search():
    rng = random.Random(6)
    for _ in range(40):
        turns = _made_up_turns(rng, 30)
        reached = {"": (0, "")}
        for first in range(0, 30, 7):
            reached = _best_edits(turns[first : first + 7], reached, first + 7 >= 30)
        assert reached == _best_edits(turns, {"": (0, "")}, True)


def test_repaired_conversations(spark):
    long = [(9, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "x") for t in range(5 * WINDOW)]
    rows = [
        (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi.", "x"),
        (2, 0, "user", "Hello.", "x"), (2, 0, "user", "Hello.", "x"), (2, 4, "user", "cut off", "x"),
        (3, None, None, None, "x"), (3, 2, "system", "Rules.", "x"),
        *long[:100], *long[101:],
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    listed = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9)], "conv_id bigint")
    edits = conversation_repair.repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(edits, listed).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", _digest("user:Hello.\nassistant:Hi."))
    assert got[2] == (3, 0, 1, 1, 2, 6, "KDR", _digest("user:Hello.\nassistant:cut off"))
    assert got[3] == (0, 1, 0, 0, 1, 6, "DD", _digest(""))
    assert got[4] == (0, 0, 0, 0, 0, 0, "", _digest(""))
    assert got[9][:6] == (1, 0, 0, 0, 1, 2) and got[9][6] == "K" * 100 + "I" + "K" * (5 * WINDOW - 101)
