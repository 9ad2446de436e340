"""Near copies among texts by a chosen-path set similarity join.

Each text is the set of its distinct word shingles. Several independent trees
branch the texts: at every level, a text follows the shingle of its set with the
smallest hash, so similar sets take the same path with a chance equal to their
similarity. A node with few texts is compared exhaustively. The texts of a crowded
one are first compared with a single member, a hub, and what links gets a common
label; then only texts of different labels are compared, so a large group of
copies meets its few outsiders and not itself. A node with many texts that are
still apart branches on, and one that keeps them to the end is compared block by
block. Each level can part two near copies, so such texts get more trees, as many
as the wanted recall needs for pairs that branch to the end.
Comparisons use the minwise hashes; what they propose is confirmed on the full
sets. Only links that join texts not yet joined are proposed, so a group of
copies costs a few links per text, not all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import carried
from strata.llm.components import connected_components, spanning_forest
from strata.llm.groups import sorted_groups
from strata.llm.places import LAST_ID, equal_groups, named
from strata.llm.staging import Staging, shuffle_partitions
from strata.llm.text import U64, hash_ranges, lower_ascii, mix, owner, slices, text_bytes, word_hashes, word_ranges

RECALL = 0.999  # of pairs that are just similar enough, in nodes of any size
TREES, DEPTH = 8, 6  # fewest trees, most levels
HASHES = 128  # at least; the first ones also choose the paths
LEAF = 128  # texts compared exhaustively
HUB_TREES = 3  # trees whose crowded nodes get a hub
ROOM, SHINGLES = 1024, 2**21  # most texts and most shingles that a block of a large node holds
STRIP = 128  # texts compared with a block in one step
CELLS = 2**22  # of a table of texts and shingles, counted in one step
DOUBT = 4.0  # standard errors by which minwise hashes may underrate a pair
SIGNED = "doc long, tag int, n long, key long, tokens binary"


def tree_plan(least: float) -> tuple[int, int, int]:
    """Trees for every text, trees for texts in large nodes, and levels, for pairs of similarity ``least``.

    A pair is lost if its paths part in every tree. Where nodes are small that
    takes one level, otherwise all of them. A text gets only the first trees if
    all its nodes there are small, which costs a pair no more than parting at
    the first level of each. That may take a tenth of the allowed loss.
    """
    least, loss = min(max(least, 0.01), 0.99), 1 - RECALL
    depth = max(1, min(DEPTH, int(math.log(0.25) / math.log(least))))
    first = max(TREES, math.ceil(math.log(loss / 20) / math.log(1 - least)))
    return first, max(first, math.ceil(math.log(0.9 * loss) / math.log(1 - least**depth))), depth


def multipliers(count: int) -> np.ndarray:
    """Odd numbers that make one hash function each."""
    return np.random.default_rng(0xC0FFEE).integers(1, 2**63, count, dtype=U64) * U64(2) + U64(1)


def shingle_sets(piece: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, ascending in each text, and where each text's begin.

    A-Z count as lower case. A text with fewer words than ``width`` has its whole
    word sequence as its only shingle, or none without words.
    """
    data, offsets = text_bytes(piece.column("text"))
    starts, ends, first = word_ranges(data, offsets)
    words, n = word_hashes(lower_ascii(data), starts, ends), np.diff(first)
    last = np.repeat(first[1:], n)
    at = np.flatnonzero(np.arange(len(words)) + np.minimum(width, np.repeat(n, n)) <= last)
    row = owner(first)[at]
    hashes = hash_ranges(words, at, at + np.minimum(width, n[row]), "word")
    order = np.argsort(hashes)
    order = order[np.argsort(row[order].astype(np.uint16 if len(n) < 65536 else np.int64), kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(row)]
    return hashes[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def sign_texts(texts: DataFrame, width: int, count: int) -> DataFrame:
    """Of each text the size of its set, a key that equal sets share, and ``count`` minwise hashes."""
    factors = multipliers(count)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, first = shingle_sets(piece, width)
                n = np.diff(first)
                filled = np.flatnonzero(n)
                tokens = np.zeros((len(n), count), "<u4")
                key = np.zeros(len(n), U64)
                if len(filled):
                    heads = first[:-1][filled]
                    for k, m in enumerate(factors):
                        tokens[filled, k] = np.minimum.reduceat(((hashes ^ (m >> U64(7))) * m) >> U64(32), heads)
                    key[filled] = mix(np.add.reduceat(mix(hashes), heads) + n[filled].astype(U64))
                offsets = np.arange(len(n) + 1, dtype=np.int32) * (4 * count)
                packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc"), piece.column("tag"), pa.array(n), pa.array(key.view(np.int64)), packed],
                    ["doc", "tag", "n", "key", "tokens"],
                )

    return texts.mapInArrow(sign, SIGNED)


def _node(level: int) -> Column:
    """The node that a text of ``tree`` enters at a level, by the text's hash for that level."""
    return F.xxhash64("node" if level else "tree", F.substring("path", 4 * level + 1, 4))


def _planted(texts: DataFrame, trees: range, depth: int) -> DataFrame:
    """Every text with its first node in each of the trees, and its hashes for all levels there as ``path``."""
    path = F.substring("tokens", F.col("tree") * depth * 4 + 1, F.lit(4 * depth))
    return texts.withColumn("tree", F.explode(F.array(*map(F.lit, trees)))).withColumn("path", path).withColumn("node", _node(0)).drop("tokens")


def hub_pairs(sets: DataFrame, depth: int) -> DataFrame:
    """Pairs (a, b) of every text in a crowded node with one member of that node."""
    rows = _planted(sets.select("key", "tokens"), range(HUB_TREES), depth)
    hub = F.min(F.struct(F.xxhash64("key"), "key"))["key"]
    crowded = rows.groupBy("node").agg(F.count("*").alias("size"), hub.alias("hub")).where(F.col("size") > LEAF)
    pairs = rows.join(crowded, "node").where("key <> hub")
    return pairs.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()


def branch(sets: DataFrame, least: float, staging: Staging) -> DataFrame:
    """Nodes of all trees whose members (key, tokens, label, length) differ in label: node, key, component (the label), size, core, apart, longest and tokens.

    The most frequent label of a node is its core. ``apart`` counts all other
    members, and ``core`` marks the rows that have that label. ``longest`` is the
    greatest length, which is the size of a member's set.
    """
    first, trees, depth = tree_plan(least)

    def mixed(rows: DataFrame, name: str) -> DataFrame:
        labels = rows.groupBy("node", "label").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
        most = F.max(F.struct("n", "label")).alias("most")
        nodes = labels.groupBy("node").agg(F.sum("n").alias("size"), most, F.max("longest").alias("longest"))
        found = rows.join(nodes.where("size > most.n"), "node")
        shape = {"core": F.col("label") == F.col("most.label"), "apart": F.col("size") - F.col("most.n")}
        return staging.keep(found.withColumns(shape).drop("most"), name)

    current = mixed(_planted(sets, range(first), depth), "level_0")
    crowded = current.where(F.col("apart") > LEAF).select("key").distinct()
    if depth > 1 and trees > first and not crowded.isEmpty():
        current = current.unionByName(mixed(_planted(sets.join(crowded, "key"), range(first, trees), depth), "level_0_crowded"))
    done = current if depth == 1 else current.where(F.col("apart") <= LEAF)
    for level in range(1, depth):
        large = current.where(F.col("apart") > LEAF)
        if large.isEmpty():
            break
        deeper = large.select("key", "tree", "path", "node", "label", "length")
        current = mixed(deeper.withColumn("node", _node(level)), f"level_{level}")
        done = done.unionByName(current if level == depth - 1 else current.where(F.col("apart") <= LEAF))
    found = done.select("key", "node", F.col("label").alias("component"), "size", "core", "apart", "longest")
    return found.join(sets.select("key", "tokens"), "key")


def deal_blocks(nodes: DataFrame) -> DataFrame:
    """Split nodes into groups of two blocks, ``low`` and ``high``, so that all members meet but core and core.

    The members apart from the core fill blocks, and each two of these are a
    group. The core is cut into pieces of a block's size, and each piece meets
    each block; the first one does so where a block meets itself. As long as one
    block holds all that is apart, a node so makes at most about twice as many
    rows as it has members, however large its core is. Blocks are limited only
    by the memory that their texts take.
    """
    room = F.greatest(F.lit(LEAF), F.least(F.lit(ROOM), F.floor(F.lit(SHINGLES) / F.col("longest"))))
    blocks = F.ceil(F.col("apart") / room)
    pieces = F.greatest(F.lit(1), F.ceil((F.col("size") - F.col("apart")) / F.greatest(F.lit(LEAF), F.col("apart") / blocks)))
    drawn = F.pmod(F.xxhash64("key", "node"), F.when(F.col("core"), pieces).otherwise(blocks))
    last = F.when(F.col("core"), blocks - 1).otherwise(blocks + pieces - 2)
    place = F.when(~F.col("core"), drawn).when(drawn > 0, blocks - 1 + drawn)
    return (
        nodes.withColumns({"block": place, "other": F.explode(F.sequence(F.lit(0).cast("long"), last))})
        .withColumn("block", F.coalesce("block", "other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("group", F.xxhash64("node", "low", "high"))
        .drop("other", "size", "apart", "longest")
    )


def _candidates(group: pa.Table, least: float) -> tuple[np.ndarray, ...]:
    """Member pairs (i, j) of a node's two blocks with different labels whose minwise hashes allow for the similarity, best first."""
    keys, block, core, label = (group[c].to_numpy() for c in ("key", "block", "core", "component"))
    tokens = np.frombuffer(b"".join(group["tokens"].to_pylist()), "<u4").reshape(len(keys), -1).T.copy()
    enough = len(tokens) * (least - DOUBT * (least * (1 - least) / len(tokens)) ** 0.5)
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    left, right = np.flatnonzero((block == low) & ~core), np.flatnonzero(block == high)
    found = []
    for start in range(0, max(1, len(left)), STRIP):
        some = left[start : start + STRIP]
        same = np.zeros((len(some), len(right)), np.int16)
        for hashes in tokens:
            same += hashes[some][:, None] == hashes[right]
        i, j = np.nonzero(same >= enough)
        alike, i, j = same[i, j], some[i], right[j]
        new = (label[i] != label[j]) & ((low != high) | core[j] | (i < j))
        found.append((i[new], j[new], alike[new]))
    i, j, alike = map(np.concatenate, zip(*found))
    order = np.lexsort((np.maximum(keys[i], keys[j]), np.minimum(keys[i], keys[j]), -alike))
    return i[order], j[order]


def _links(keys: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    a, b = np.minimum(keys[i], keys[j]), np.maximum(keys[i], keys[j])
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _in_nodes(nodes: DataFrame, compare) -> DataFrame:
    parts = shuffle_partitions(nodes.sparkSession)
    placed = deal_blocks(nodes)
    return placed.repartition(parts, "group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long").distinct()


def propose(nodes: DataFrame, least: float) -> DataFrame:
    """In each node, as few likely pairs (a, b) as join all that likely pairs can join, the likeliest first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            keys, label = (group[c].to_numpy() for c in ("key", "component"))
            i, j = _candidates(group, least)
            if len(i):
                chosen = spanning_forest(len(keys), i, j, np.arange(len(i)), np.unique(label, return_inverse=True)[1])
                yield _links(keys, i[chosen], j[chosen])

    return _in_nodes(nodes, compare)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, as a matrix."""
    values, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order, heads = equal_groups(values)
    member, column = member[order], np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(order)]))
    shared, step = np.zeros((len(sets), len(sets)), np.int64), max(1, CELLS // len(sets))
    for start in range(0, len(heads), step):
        a, b = np.searchsorted(column, [start, start + step])
        has = np.zeros((len(sets), min(step, len(heads) - start)), np.float32)
        has[member[a:b], column[a:b] - start] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def link_apart(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between members of a node that have different components, found on their full sets.

    A proposed pair that failed stood for all others between its components, so
    each of these is tried until one links them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            keys, label = (group[c].to_numpy() for c in ("key", "component"))
            if (label == label[0]).all():
                continue
            i, j = _candidates(group, percent / 100)
            if not len(i):
                continue
            members, place = np.unique(np.r_[i, j], return_inverse=True)
            sets = [group["shingles"][int(k)].values.to_numpy() for k in members]
            size, (x, y) = np.array([len(s) for s in sets]), place.reshape(2, -1)
            shared = shared_shingles(sets)[x, y]
            alike = 100 * shared >= percent * (size[x] + size[y] - shared)
            i, j = i[alike], j[alike]
            if len(i):
                chosen = spanning_forest(len(keys), i, j, np.arange(len(i)), np.unique(label, return_inverse=True)[1])
                yield _links(keys, i[chosen], j[chosen])

    return _in_nodes(nodes, compare)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with 100 * shared shingles >= percent * all shingles of both."""
    a = sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def full_sets(texts: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """(key, shingles) of one text for each (key, doc, tag) in ``keys``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, first = shingle_sets(piece, width)
                lists = pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column("key"), lists.cast(pa.list_(pa.int64()))], ["key", "shingles"])

    wanted = texts.join(keys, ["doc", "tag"]).mapInArrow(collect, "key long, shingles array<long>")
    return wanted.dropDuplicates(["key"])


def link_near_copies(
    docs: DataFrame, percent: int = 85, width: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc, tag, n_shingles, component_id, first): texts joined by links of at least ``percent`` % similarity.

    Similarity is shared shingles over all shingles of both texts. Texts without
    words link with nothing. A null id comes after all others; doc and tag name
    a row as in ``places``. ``first`` is true for one (doc, tag) of each group.
    """
    staging, texts = Staging(docs.sparkSession, "minhash_dedup"), named(docs, id_column, text_column)
    _, trees, depth = tree_plan(percent / 100)
    signed = staging.keep(sign_texts(texts, width, max(HASHES, trees * depth)), "signed")
    one = F.min(F.struct("doc", "tag")).alias("one")
    classes = signed.where("n > 0").groupBy("key").agg(one, F.first("n").alias("length"), F.first("tokens").alias("tokens"))
    classes = staging.keep(classes.select("key", "one.*", "length", "tokens"), "classes")

    def sets_of(pairs: DataFrame, name: str, known: DataFrame | None = None) -> DataFrame:
        """Full sets of the texts in pairs, added to those that are known."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        wanted = wanted if known is None else wanted.join(known, "key", "left_anti")
        found = staging.keep(full_sets(texts, classes.join(wanted, "key").select("key", "doc", "tag"), width), name)
        return found if known is None else known.unionByName(found)

    def labelled(rows: DataFrame, links: DataFrame, name: str) -> DataFrame:
        """Rows with the component of their key, which is the key itself if nothing links it."""
        found = staging.keep(connected_components(links, staging, f"joined_{name}"), f"components_{name}")
        return rows.join(found.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))

    hubs = staging.keep(hub_pairs(classes, depth), "hub_pairs")
    sets = sets_of(hubs, "hub_sets")
    links = staging.keep(confirm(hubs, sets, percent), "hub_links")
    known = labelled(classes.select("key", "length", "tokens"), links, "hubs")
    known = staging.keep(known, "labelled")
    nodes = staging.keep(branch(known.withColumnRenamed("component", "label"), percent / 100, staging), "nodes")
    staging.drop_all_but("signed", "classes", "hub_sets", "hub_links", "nodes")

    first = staging.keep(propose(nodes, percent / 100), "pairs")
    # Whatever can be linked has a likely pair in its node or a hub, so these sets are all that is needed.
    sets = sets_of(first, "sets", sets)
    links = links.unionByName(staging.keep(confirm(first, sets, percent), "links"))
    components = staging.keep(connected_components(links, staging, "joined"), "components_1")
    label = F.coalesce("component", "key").alias("component")
    nodes = nodes.drop("component")
    now = nodes.join(components.withColumnRenamed("id", "key"), "key", "left").select(*nodes.columns, label)
    mixed = now.groupBy("node").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    apart = now.join(mixed.select("node"), "node").join(sets, "key")
    more = staging.keep(link_apart(apart, percent), "more_links")
    if not more.isEmpty():
        components = staging.keep(connected_components(links.unionByName(more), staging, "all"), "components_2")
    grouped = classes.join(components, classes.key == components.id).select("key", "doc", "component")
    least = grouped.groupBy("component").agg(F.min(F.struct("doc", "key")).alias("least"))
    least = staging.keep(grouped.join(least, "component").select("key", "least"), "least")
    own = classes.join(least, "key", "left").select(
        "key",
        F.coalesce("least.doc", "doc").alias("component_id"),
        F.when(F.coalesce(F.col("least.key") == F.col("key"), F.lit(True)), F.struct("doc", "tag")).alias("one"),
    )
    alone = F.col("n") == 0
    linked = signed.join(own, "key", "left").select(
        "doc",
        "tag",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"),
        (alone | F.coalesce(F.col("one") == F.struct("doc", "tag"), F.lit(False))).alias("first"),
    )
    linked = staging.keep(linked, "linked")
    staging.drop_all_but("linked")
    return linked


def drop_near_copies(
    docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of one document of each group of near copies, the one with the smallest id, all columns unchanged.

    Of rows that repeat an id and text, one stays.
    """
    linked = link_near_copies(docs, percent, width, id_column, text_column)
    first = linked.where("first").select("doc", "tag").distinct()
    rows = named(docs, id_column, text_column, carried(docs, docs.columns)).drop("text")
    return rows.join(first, ["doc", "tag"]).dropDuplicates(["doc", "tag"]).select("row.*")


def near_copies(docs: DataFrame, percent: int = 85, width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, n_shingles, component_id and kept, for groups of near copies.

    component_id is the smallest id that links lead to, itself included, and
    kept marks the row of that id. Rows that repeat an id with the same text are
    one document. Null ids come last; a component of such rows alone has a null
    name and keeps them. An empty table gives an empty result.
    """
    linked = link_near_copies(docs, percent, width, id_column, text_column)

    def shown(name: str):
        return F.when(F.col(name) != F.lit(LAST_ID), F.col(name))

    return linked.select(
        shown("doc").alias(id_column),
        "n_shingles",
        shown("component_id").alias("component_id"),
        (F.col("doc") == F.col("component_id")).alias("kept"),
    )
