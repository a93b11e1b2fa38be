"""A Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each row.

Rows are the leaves of one tree per language, and the trees' roots the leaves of a last tree. On
every level, up to ``ARITY`` consecutive nodes become their parent: the node in slot zero finds the
others by an equijoin on their computed indices, and emits the parent. The nodes' indices say
where they stand, so no task ever holds a whole level.

Proofs come from the top down. A parent's way to the root is joined to the few nodes below it, so
only the lowest level is as large as the dataset, and it is joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldenlake.session import stored
from goldenlake.sources.tables import read_table

ARITY = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RANGE_ROWS = 1 << 20
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def hashed(parts: Column) -> Column:
    """Lower-case hex SHA-256 of an array of texts, one after another."""
    return F.sha2(F.array_join(parts, "").cast("binary"), 256)


def leaf_hash(values: dict[str, Column]) -> Column:
    """The hash of a row's fields: each ``-`` if null, else its number of bytes, ``:`` and it."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
        for value in (values[field].cast("string") for field in FIELDS)]).cast("binary"), 256)


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``index``, their place from 0 within ``group`` by ``order``, ``size``, the
    group's number of rows, and ``tree``, a number that ascends with the group, null first. Rows
    are sorted by ranges, and each range's counts per group say where it begins, so a group may be
    of any size."""
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 rows.count() // RANGE_ROWS + 1)
    placed = stored(
        rows.repartitionByRange(ranges, F.asc_nulls_first(group), *order)
        .sortWithinPartitions(F.asc_nulls_first(group), *order)
        .withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), name)
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range", group).agg(F.min("row").alias("first"), F.count("row").alias("n")) \
        .select(F.col("range").alias("_range"), F.col(group).alias("_group"),
                (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                F.sum("n").over(whole).alias("size"), F.min("first").over(whole).alias("tree"))
    starts = stored(starts, f"{name}-starts")
    return placed.join(starts, (F.col("range") == F.col("_range")) & F.col(group).eqNullSafe(
        F.col("_group"))).withColumn("index", F.col("row") + F.col("shift")).drop(
            "range", "row", "shift", "_range", "_group")


def _runs(nodes: DataFrame, name: str) -> DataFrame:
    """The parents of ``nodes`` (tree, index, size, node): tree, index, size, ``nodes`` as an array
    and ``hash``. The node in slot zero looks for its siblings at the indices that follow it."""
    last = F.least(F.col("index") + ARITY, F.col("size")) - 1
    first = nodes.where(F.col("index") % ARITY == 0).select(
        "tree", "index", "size", F.explode(F.sequence("index", last)).alias("sibling"))
    siblings = nodes.select("tree", F.col("index").alias("sibling"), "node")
    runs = first.join(siblings, ["tree", "sibling"]).groupBy("tree", "index", "size").agg(
        F.array_sort(F.collect_list(F.struct("sibling", "node")))["node"].alias("nodes"))
    return stored(runs.select(
        "tree", F.floor(F.col("index") / ARITY).alias("index"),
        F.ceil(F.col("size") / ARITY).alias("size"), "nodes",
        hashed(F.col("nodes.hash")).alias("hash")), name)


def _levels(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """(the runs of every level from the lowest, one ``hash`` per tree) of ``leaves`` (tree, index,
    size, node)."""
    height, levels, nodes = leaves.agg(F.max("size")).first()[0] or 0, [], leaves
    roots = leaves.where(F.col("size") == 1).select("tree", F.col("node.hash").alias("hash"))
    while height > 1:
        runs = _runs(nodes.where(F.col("size") > 1), f"{name}-{len(levels)}")
        levels.append(runs)
        roots = roots.unionByName(runs.where(F.col("size") == 1).select("tree", "hash"))
        nodes = runs.select("tree", "index", "size", F.struct("hash").alias("node"))
        height = -(-height // ARITY)
    return levels, roots


def _nodes_with_ways(runs: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of ``runs`` with ``way``: the siblings before and after it and after each of its
    ancestors, up to the root. ``above`` has the parents' ways."""
    held = F.col("nodes.hash")
    siblings = F.struct(
        F.array_join(F.slice(held, F.lit(1), F.col("slot")), "").alias("before"),
        F.array_join(F.slice(held, F.col("slot") + 2, F.lit(ARITY)), "").alias("after"))
    return (runs.join(above, ["tree", "index"])
            .select("*", F.posexplode("nodes").alias("slot", "node"))
            .select("tree", (F.col("index") * ARITY + F.col("slot")).alias("index"), "node",
                    F.concat(F.array(siblings), "way").alias("way")))


def _with_ways(leaves: DataFrame, levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The leaves of all trees with their ways to the last root. ``top`` has each tree's own."""
    def of_roots(nodes: DataFrame) -> DataFrame:
        return nodes.where(F.col("size") == 1).join(top, "tree")

    above = None
    for runs in reversed(levels):
        ways = of_roots(runs).select("tree", "index", "way")
        if above is not None:
            ways = ways.unionByName(above.select("tree", "index", "way"))
        above = _nodes_with_ways(runs, ways)
    lone = of_roots(leaves).select("tree", "index", "node", "way")
    return lone if above is None else lone.unionByName(above)


def folded(leaf: Column, way: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``way``."""
    return F.aggregate(way, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def manifest(docs: DataFrame, checked: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified for every row of
    ``docs`` (doc_id, source, lang, n_chars, text).

    ``leaf`` is the hash of the row, ``subroot`` that of its language's rows by ascending doc_id,
    and ``root`` that of all languages, null first. ``proof_sha256`` is the hash of all siblings
    on the way up. ``checked`` replaces fields, to hold a later state of the rows against the
    manifest: ``folded_root`` is the root that the row as it is now leads to, and ``verified`` says
    whether that is still the root.

    Null fields differ from empty ones, and texts are hashed whole. Rows with a null or repeated
    id are leaves too, ordered by their hashes. Further columns are ignored; an empty table has an
    empty manifest."""
    fields = {field: F.col(field) for field in FIELDS}
    leaves = stored(docs.select(
        "doc_id", "lang", leaf_hash(fields).alias("hash"),
        leaf_hash({**fields, **(checked or {})}).alias("checked")), "leaves")
    placed = numbered(leaves, "lang", ["doc_id", "hash", "checked"], "ordered-leaves").select(
        "tree", "index", "size", F.struct("hash", "doc_id", "checked").alias("node"))
    levels, subroots = _levels(placed, "tree")
    top = numbered(subroots.select(F.lit(0).alias("all"), F.struct("hash", "tree").alias("node")),
                   "all", ["node.tree"], "subroots")
    top_levels, roots = _levels(top, "top")
    roots = roots.withColumn("way", F.array().cast("array<struct<before:string,after:string>>"))
    root = roots.first()
    ways = stored(_with_ways(top, top_levels, roots.select("tree", "way")).select(
        "node.tree", F.col("node.hash").alias("subroot"), "way"), "ways-of-subroots")
    proved = _with_ways(placed, levels, ways.select("tree", "way"))
    siblings = F.flatten(F.transform("way", lambda level: F.array(level["before"], level["after"])))
    return (proved.join(ways.select("tree", "subroot"), "tree")
            .select(F.col("node.doc_id").alias("doc_id"), F.col("node.hash").alias("leaf"), "subroot",
                    F.lit(root["hash"] if root else None).cast("string").alias("root"),
                    hashed(siblings).alias("proof_sha256"),
                    folded(F.col("node.checked"), F.col("way")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all ``documents``, held against a copy in which every third document, by
    the checksum of its id, has lost its capital letters."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                     F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    return manifest(read_table(spark, tables_dir, "documents"), {"text": altered})
