"""The prefix tree of conversations: what they have in common from their first turn on.

Conversations that begin alike could be processed once up to where they part.  The tree
says where that is, how many conversations meet there, and how much text it would save.

Blocks of conversations are worked through with vertical bitmaps.  For every place and
turn a bitmap marks the conversations of the block that have this turn there.  From the
root down, a node's bitmap cut with those of the next place gives its children; counted
bits are their sizes.  Nodes of all blocks with the same turns are then added up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint

#: Conversations, and turns from which on no more are added, in one block.
BLOCK, BLOCK_TURNS = 4096, 1_000_000
ROOT = bytes(16)


def conversation_turns(table: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a row for each turn (``conv_id, turn, role, text``).

    ``turns`` holds a digest of role and text, and the code points of the text, in the
    order of ``turn`` (null first, then by digest).  A null role or text is empty.  Rows
    without a ``conv_id`` are left out; repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = table.where("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("size")).alias("one"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all")).select(
        "conv_id", F.transform("all", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    block, turns = [], 0
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            block.append(row)
            turns += len(row.digests)
            if len(block) >= BLOCK or turns >= BLOCK_TURNS:
                yield block
                block, turns = [], 0
    if block:
        yield block


def _nodes(block: list[tuple]) -> Iterator[tuple]:
    """Every node of a block: its place in this list's parent, digest, depth, bitmap of
    members, first member, code points of its last turn, bitmap of those that end here.
    Parents come before their children."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, row in enumerate(block):
        ended[len(row.digests)] |= 1 << i
        for place, digest in enumerate(row.digests):
            postings[place, digest] |= 1 << i
    ahead, at = [(-1, ROOT, 0, (1 << len(block)) - 1)], 0
    while ahead:
        parent, node, depth, members = ahead.pop()
        first = (members & -members).bit_length() - 1
        ends = members & ended.get(depth, 0)
        yield parent, node, depth, members, first, int(block[first].sizes[depth - 1]) if depth else 0, ends
        rest = members ^ ends
        while rest:
            digest = block[(rest & -rest).bit_length() - 1].digests[depth]
            child = rest & postings[depth, digest]
            ahead.append((at, hashlib.blake2b(node + digest, digest_size=16).digest(), depth + 1, child))
            rest ^= child
        at += 1


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["node", "parent", "depth", "conv_id", "n_convs", "ends"]
    for block in _blocks(batches):
        seen, rows = [], []
        for parent, node, depth, members, first, _, ends in _nodes(block):
            seen.append(node)
            rows.append((node, seen[parent] if depth else None, depth, block[first].conv_id, members.bit_count(),
                         ",".join(str(block[i].conv_id) for i in _bits(ends)) if ends else None))
        yield pd.DataFrame(rows, columns=names)


def _added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per node of a block, what its subtree adds to the totals.  ``first_own`` is the depth
    from which on a conversation is its nodes' smallest member, ``leaf`` whether its last
    node has no children."""
    for block in _blocks(batches):
        nodes = list(_nodes(block))
        leaf = sum(1 << i for i, row in enumerate(block) if row.leaf)
        saved = [0] * len(nodes)
        for at in range(len(nodes) - 1, -1, -1):
            parent, _, depth, members, first, size, _ = nodes[at]
            saved[at] += (members.bit_count() - (block[first].first_own <= depth)) * size
            if parent >= 0:
                saved[parent] += saved[at]
        yield pd.DataFrame({"node": [n[1] for n in nodes], "saved_tokens": saved,
                            "n_leaves": [(n[3] & leaf).bit_count() for n in nodes]})


def _end_digests(pieces: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from pieces of id lists (``node, conv_id, ends``).  The pieces
    of a node follow each other, so only the running hash is held."""

    def run(batches):
        node, running = None, None
        for pdf in batches:
            done = []
            for own, ends in zip(pdf["node"], pdf["ends"]):
                if own != node:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = own, hashlib.sha256(ends.encode())
                else:
                    running.update(b"," + ends.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "from").select("node", "ends").mapInPandas(
        run, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the tree of ``conv_id, turns`` (see ``conversation_turns``).

    A node at depth ``d`` stands for one sequence of ``d`` turns; its members are the
    conversations that begin with it.  Returns ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``, null at the root), ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (code points in the subtree that members
    share with a member counted before) and ``ends_sha256`` (SHA-256 of the ascending ids,
    joined by commas, of the members that end there).  Ids must be unique.  Without
    conversations there is no node.

    Texts don't travel: a turn is a digest of 16 bytes, and a conversation's turns must fit
    a task in that form.  A node costs one row for each block that has it, so beginnings
    that very many conversations share spread over all tasks.
    """
    # blocks of consecutive ids, so that the lists of ends are pieces of the whole lists
    ordered = lambda df: df.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    plain = reliable_checkpoint(conversations.select(
        "conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes")))
    parts = reliable_checkpoint(ordered(plain).mapInPandas(
        _grown, "node binary, parent binary, depth long, conv_id long, n_convs long, ends string"))
    nodes = reliable_checkpoint(parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = reliable_checkpoint(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    own = counted.groupBy("conv_id").agg(F.min("depth").alias("first_own"), F.max(F.col("n_children") == 0).alias("leaf"))
    never = F.lit((1 << 62))
    totals = ordered(plain.join(own, "conv_id", "left").withColumn("first_own", F.coalesce("first_own", never))
                     .withColumn("leaf", F.coalesce("leaf", F.lit(False)))).mapInPandas(
        _added_up, "node binary, saved_tokens long, n_leaves long").groupBy("node").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    ends = _end_digests(parts.where("ends is not null").select("node", F.col("conv_id").alias("from"), "ends"))
    # below the node where a conversation becomes the smallest member, it is so of the parent too
    tops = counted.join(own.select("conv_id", F.col("first_own").alias("depth")), ["conv_id", "depth"]).where("depth > 0")
    above = tops.select("node", "parent").join(
        counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("other")), "parent").select("node", "other")
    return (counted.join(totals, "node").join(ends, "node", "left").join(above, "node", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("other", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
