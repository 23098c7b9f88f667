import random
import re
from itertools import product

import pytest

from climgrid.llm.chat_format import ENDING, NAME, RELABEL, ROLES, START, STEPS, chat_transcripts, format_chats, repair

LEGAL = re.compile(r"(<\|system\|>\n[^<]*<\|end\|>\n)?(<\|user\|>\n[^<]*<\|end\|>\n<\|assistant\|>\n[^<]*<\|end\|>\n)+")


def cost(given, roles):
    total, state = 0.0, START
    for old, role in zip(given, roles, strict=True):
        if (state, role) not in STEPS:
            return float("inf")
        total += STEPS[state, role][0] + (0 if old == role else RELABEL if old else NAME)
        state = role
    return total + ENDING[state]


def transcripts(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.part, r.place)):
        found[r.conv_id] = found.get(r.conv_id, "") + r.rendered
    return found


def test_repair_has_the_lowest_cost_of_all_labellings():
    for n in range(1, 6):
        for given in product(range(4), repeat=n):
            assert cost(given, repair(list(given))) == min(cost(given, roles) for roles in product(range(1, 4), repeat=n))


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_legal_conversations_stay_and_others_become_legal(spark, many_partitions):
    # Turns are made up for the test.
    rng = random.Random(1)
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (2, 0, "user", "a"), (2, 1, "user", "b"),
            (3, 0, "assistant", "x"), (4, None, None, None), (None, 1, "User ", "<|end|>")]
    rows += [(5, k, rng.choice([*ROLES, "bot", None]), f"t{k}") for k in range(3000)]  # over several partitions
    rows += [(k, t, rng.choice(ROLES), "z") for k in range(10, 60) for t in range(rng.randint(1, 9))]
    df = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5))
    got = transcripts(df)
    assert df.count() == len(rows) and df.select("part").distinct().count() > 1
    assert all(LEGAL.fullmatch(t.replace("< |", "")) for t in got.values())
    assert got[1] == "<|system|>\nbe kind<|end|>\n<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert got[2].startswith("<|user|>\na\nb<|end|>\n<|assistant|>\n")
    long = [ROLES.index(r[2]) if r[2] in ROLES else 0 for r in rows if r[0] == 5]
    roles = [ROLES.index(r.role) for r in sorted(df.where("conv_id = 5").collect(), key=lambda r: r.turn)]
    assert cost(long, roles) == cost(long, repair(long))
    assert format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_whole_table_becomes_legal(spark, folder):
    n = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id").distinct().count()
    got = transcripts(chat_transcripts(spark, folder))
    assert len(got) == n and all(LEGAL.fullmatch(t.replace("< |", "")) for t in got.values() if t.count("<") == t.count("<|"))
