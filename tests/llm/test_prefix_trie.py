"""The prefixes of conversations against a trie built in memory."""

import hashlib
from collections import defaultdict

import pytest

from botsift.llm.prefix_trie import conversation_prefixes

SCHEMA = "conv_id long, position int, role string, text string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for k in filter(None, members):
        children[k[:-1]].append(k)
    leaves, saved, out = {}, {}, []
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[x] for x in children[k]) or 1
        saved[k] = (len(members[k]) - 1) * (len(k[-1][1]) if k else 0) + sum(saved[x] for x in children[k])
        ends = ",".join(str(c) for c in sorted(members[k]) if len(conversations[c]) == len(k))
        out.append((min(members[k]), len(k), min(members[k[:-1]]) if k else -1, len(members[k]), len(children[k]),
                    leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def check(spark, conversations, extra=()):
    rows = [(c, p, role, text, "x") for c, turns in conversations.items() for p, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in conversations]
    got = conversation_prefixes(spark.createDataFrame([*rows, *extra], SCHEMA)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == expected(conversations)


def test_equal_a_trie_in_memory(spark):
    """Made-up chats: a third are equal, some end inside others, some are empty or one long thread."""
    texts = ["", "hi", "hi\n", "häagen 漢", "ok:1"]
    chats = {i: [("user", texts[(i * j) % 5]) for j in range(i % 6)] for i in range(1, 60)}
    chats |= {i: [("user", "hello"), ("assistant", "hello there")] for i in range(5000, 9000, 100)}
    chats |= {70: [], 71: [("", "userhi")], 72: [("user", "hi")], 73: [("a", str(i)) for i in range(700)]}
    check(spark, chats, [(None, 1, "user", "no conversation", "x")])


@pytest.mark.parametrize("chats", [{}, {5: []}, {5: [("user", "a")]}])
def test_few_or_no_conversations(spark, chats):
    check(spark, chats)
