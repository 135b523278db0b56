"""A Merkle manifest of a data set: one digest for all rows, and a short proof for each.

Rows become leaves; within each part of the data set (a language, say) every
``FAN`` consecutive nodes are hashed into one, and the parts' roots are hashed
likewise into the root.  Proofs are found by pointer jumping: every node first knows
its siblings on the way to its parent, and repeated self-joins double the distance,
so the number of joins grows with the logarithm of the tree's height.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.session import run_scratch

FAN = 8
# Ancestors broadcast to all tasks, at most; beyond that no ancestor has many descendants' share of a shuffle.
SHARED_NODES = 4096
PROOF = "array<struct<before: string, after: string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of values, each written as ``-`` if null, else as its length in bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof, the siblings before and after it level by level."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _placed(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their place (from 0) in their part by ``order``, and the part's size.

    A range-partitioned sort splits large parts over tasks; only counts per part and
    task are added up.
    """
    ranged = rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    ranged = _stored(ranged.withColumn("at", F.monotonically_increasing_id()), path)
    counts = ranged.groupBy("part", F.shiftright("at", 33).alias("task")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    earlier = Window.partitionBy("part").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("part").alias("_part"), F.col("task").alias("_task"), "start",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("part")).alias("size"))
    same = F.col("part").eqNullSafe(F.col("_part")) & (F.shiftright("at", 33) == F.col("_task"))
    return (ranged.join(counts, same).withColumn("place", F.col("at") - F.col("start") + F.col("before"))
            .drop("_part", "_task", "at", "start", "before"))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _siblings(children: Column, at: Column) -> Column:
    """Digests before and after the child at a place of its run."""
    digests = F.transform(children, lambda child: child["digest"])
    return F.struct(_joined(F.slice(digests, F.lit(1), at)).alias("before"),
                    _joined(F.slice(digests, at + 2, F.greatest(F.size(children) - at - 1, F.lit(0)))).alias("after"))


def _runs(nodes: DataFrame, level: int, tree: str, *carried: str) -> DataFrame:
    """Every ``FAN`` consecutive nodes of a part as one node of the next level, with its children in order."""
    child = F.struct("place", "digest", *carried)
    grouped = nodes.groupBy("part", F.floor(F.col("place") / FAN).alias("run")).agg(
        F.sort_array(F.collect_list(child)).alias("children"), F.first("size").alias("below"))
    hashed = F.sha2(_joined(F.transform("children", lambda c: c["digest"])), 256)
    name = F.concat(F.lit(f"{tree}{level}/"), F.col("run").cast("string"), F.coalesce(F.concat(F.lit("="), "part"), F.lit("")))
    return grouped.select("part", F.col("run").alias("place"), F.ceil(F.col("below") / FAN).alias("size"), name.alias("node"),
                          F.when(F.col("below") == 1, F.col("children")[0]["digest"]).otherwise(hashed).alias("digest"),
                          "below", "children")


def _grow(nodes: DataFrame, level: int, tree: str, path: str) -> tuple[DataFrame | None, DataFrame, int]:
    """Hash nodes level by level up to one per part: steps from child to parent, the parts' roots, the last level."""
    steps, roots = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while True:
        roots.append(nodes.where("size = 1").select("part", "node", "digest"))
        if largest == 1:
            break
        level, largest = level + 1, -(-largest // FAN)
        runs = _stored(_runs(nodes.where("size > 1"), level, tree, "node"), f"{path}/{tree}{level}")
        child = runs.select(F.col("node").alias("above"), "children", F.posexplode("children").alias("at", "child"))
        steps.append(child.select(F.col("child.node").alias("node"), "above", F.lit(level - 1).alias("level"),
                                  F.array(_siblings(F.col("children"), F.col("at"))).alias("steps")))
        nodes = runs
    return (reduce(DataFrame.union, steps) if steps else None), reduce(DataFrame.union, roots), level


def _jump(steps: DataFrame, height: int, path: str) -> DataFrame:
    """Siblings from every node up to the root, in as many self-joins as doubling the distance takes."""
    distance = 1
    while distance < height:
        steps = _stored(steps, f"{path}/jump{distance}")
        above = steps.where(F.col("level") > distance).select(
            F.col("node").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"),
            F.col("part_root").alias("later_root"))
        above = F.broadcast(above) if above.count() <= SHARED_NODES else above
        jumped = steps.where("above is not null").join(above, "above")
        jumped = jumped.select("node", F.col("next").alias("above"), "level", F.concat("steps", "more").alias("steps"),
                               F.coalesce("part_root", "later_root").alias("part_root"))
        steps = jumped.union(steps.where("above is null"))
        distance *= 2
    return steps


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Root, part root and proof for every row of ``leaves`` (part, key, leaf, ...).

    Leaves are ordered by key within their part, equal keys by leaf; parts by value, null
    first.  All columns stay, and ``part_root``, ``root`` and ``proof`` are added; ``proof``
    is an array of (before, after), for :func:`fold_proof`.  A part with one leaf has it as
    its root; an empty table gives no rows.  Columns may hold nulls, but for ``leaf``.
    """
    spark, path = leaves.sparkSession, run_scratch(leaves.sparkSession, "manifest")
    own = F.struct(*leaves.columns)
    hashed = _stored(leaves.select("part", "key", F.col("leaf").alias("digest"), own.alias("own")), f"{path}/leaves")
    bottom = _runs(_placed(hashed, ["key", "digest"], f"{path}/placed"), 1, "part", "own")
    bottom = _stored(bottom, f"{path}/part1")
    inner, parts, height = _grow(bottom, 1, "part", path)
    parts = _stored(parts, f"{path}/parts")
    named = parts.select(F.lit("").alias("part"), F.col("part").alias("key"), "node", "digest")
    outer, top, last = _grow(_placed(named, ["key"], f"{path}/order"), height, "all", path)
    root = top.first()
    found = [(root["node"], None, last, [])] if root else []
    start = spark.createDataFrame(found, f"node string, above string, level int, steps {PROOF}")
    steps = [s for s in (inner, outer) if s is not None]
    roots = parts.select("node", F.col("digest").alias("part_root"))
    steps = reduce(DataFrame.union, steps, start).join(roots, "node", "left")
    paths = _jump(steps.select("node", "above", "level", "steps", "part_root"), last, path)
    leaves = bottom.select("node", "below", "children", F.posexplode("children").alias("at", "child")).join(
        paths.select("node", "part_root", "steps"), "node")
    mine = F.when(F.col("below") > 1, F.array(_siblings(F.col("children"), F.col("at")))).otherwise(F.array().cast(PROOF))
    digest = F.lit(root["digest"] if root else None).cast("string")
    return leaves.select("child.own.*", "part_root", digest.alias("root"), F.concat(mine, "steps").alias("proof"))


def verify_documents(docs: DataFrame) -> DataFrame:
    """Prove every document against the manifest of all, a third of them altered after it was made.

    Leaves are digests of doc_id, source, lang, n_chars and text; parts are languages.  Where 3
    divides the CRC-32 of the doc_id, the text is lower-cased (A-Z) before its leaf is
    computed anew; such documents fail unless that changes nothing.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     row_digest(*fields, F.translate("text", UPPER, LOWER)))
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"),
                         row_digest(*fields, F.col("text")).alias("leaf"), altered.alias("altered"))
    proved = build_manifest(leaves)
    siblings = F.transform("proof", lambda level: F.concat(level["before"], level["after"]))
    return proved.select(
        F.col("key").alias("doc_id"), "leaf", F.col("part_root").alias("subroot"), "root",
        F.sha2(_joined(siblings), 256).alias("proof_sha256"),
        fold_proof(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document of ``documents``, a third of them altered."""
    return verify_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
