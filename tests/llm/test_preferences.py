"""Preference pairs: the common turns are rendered once, and only the assistant's turns are learned."""

from __future__ import annotations

from quayside.llm.preferences import preference_pairs


def say(role, text):
    return f"<|{role}|>\n{text}\n<|end|>\n"


def test_prompt_and_completions(spark):
    # Made up for the test: chats that part late, at once or never, one side only, long ones, nulls and repeated turns.
    long = [(5, i, "user", f"t{i}") for i in range(700)]
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (1, 2, "user", "Why?"), (1, 3, "assistant", "So"),
              (2, 0, "user", "A"), (3, 0, "user", "same"), (4, 0, "assistant", "only here"), *long, (5, 700, "assistant", "good"),
              (None, None, None, None), (6, 1, "user", "b"), (6, 1, "user", "a"), (6, 2, "assistant", "x")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (1, 2, "user", "Why?"), (2, 0, "user", "B"),
                (3, 0, "user", "same"), *long, (None, None, None, "other"), (6, 1, "user", "a"), (6, 1, "user", "b")]
    kind = "conv_id long, turn long, role string, text string, prompt string"
    a, b = (spark.createDataFrame([(*r, "x") for r in rows], kind) for rows in (chosen, rejected))
    got = {r.conv_id: (r.prompt_turns, r.prompt, *([tuple(s) for s in side] for side in (r.chosen, r.rejected)))
           for r in preference_pairs(a, b).collect()}
    assert got == {
        1: (1, say("user", "Hi"), [(say("assistant", "Yes"), True), (say("user", "Why?"), False), (say("assistant", "So"), True)],
            [(say("assistant", "No"), True), (say("user", "Why?"), False)]),
        2: (0, "", [(say("user", "A"), False)], [(say("user", "B"), False)]),
        3: (1, say("user", "same"), [], []),
        4: (0, "", [(say("assistant", "only here"), True)], []),
        5: (700, "".join(say("user", f"t{i}") for i in range(700)), [(say("assistant", "good"), True)], []),
        6: (2, say("user", "a") + say("user", "b"), [(say("assistant", "x"), True)], []),
        None: (0, "", [(say("user", ""), False)], [(say("user", "other"), False)]),
    }
    assert preference_pairs(a.limit(0), b.limit(0)).count() == 0
