"""The prefix trie against one built turn by turn, over small made-up conversations."""

import random
from hashlib import sha256

from tripflow.llm.prefix_trie import NODE, SpillingQueue, id_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def conversations():
    """Made-up chats of up to 12 turns with few different texts, so that many begin alike; two are long."""
    rng = random.Random(3)
    chats = {one: [(rng.choice("ua"), rng.choice(["", "hi", "why?", "ok"])) for _ in range(rng.randrange(12))]
             for one in range(400)}
    chats |= {one: [("u", "hi")] * 3 for one in range(1000, 1300)}  # copies
    chats |= {2000 + one: [("u", str(turn % 7)) for turn in range(90 + one)] for one in range(2)}
    return chats


def expected(chats):
    """(smallest member, depth, parent's, members, children, leaves, saved characters, ids that end there)."""
    members, ends = {(): []}, {}
    for one in sorted(chats):
        path = tuple(chats[one])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(one)
        ends.setdefault(path, []).append(one)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    totals, rows = {}, []
    for path in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children.get(path, [])]
        own = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        totals[path] = (sum(one[0] for one in below) or 1, own + sum(one[1] for one in below))
        ids = ",".join(map(str, ends.get(path, [])))
        rows.append((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(below),
                     *totals[path], sha256(ids.encode()).hexdigest() if ids else None))
    return sorted(rows, key=str)


def collected(nodes, ends):
    found = nodes.join(id_digests(ends, NODE, "conv_id"), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ids_sha256"
    )
    return sorted(map(tuple, found.collect()), key=str)


def test_trie_matches_one_built_turn_by_turn(spark):
    chats = conversations()
    rows = [(one, turn, role or None, text or None, "x") for one, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "u", "lost", "x")], SCHEMA)
    ids = spark.createDataFrame([(one,) for one in [*chats, None]], "conv_id long")
    assert collected(*prefix_trie(turns, ids)) == expected(chats)
    # Queues that spill after every few messages change nothing.
    with_turns = {one: chat for one, chat in chats.items() if chat}
    assert collected(*prefix_trie(turns, queued=3)) == expected(with_turns)


def test_repeated_and_unplaced_turns_count_and_no_turns_give_no_nodes(spark):
    rows = [(7, None, "u", "first", "x"), (7, 1, "u", "again", "x"), (7, 1, "u", "again", "x")]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert nodes.count() == 4 and ends.first().depth == 3
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_queue_gives_messages_back_in_order():
    rng, queue, out = random.Random(2), SpillingQueue(2, 10), []
    messages = [(rng.randrange(-50, 50), rng.randrange(5)) for _ in range(500)]
    for message in messages:
        queue.push(message)
    while queue.first() is not None:
        out.append(queue.pop())
    assert out == sorted(messages) and queue.spills > 10
