"""A Merkle manifest of a dataset: one root, and for every row the proof that leads to it.

Rows are leaves. The leaves of a group (for documents: a language) form one
tree, in which every ``FANOUT`` consecutive nodes become one parent; the roots
of the groups are the leaves of a last tree, whose root stands for the dataset.

The leaves lie in aligned blocks of ``FANOUT ** BLOCK_LEVELS``, and each block
hashes its own subtree. Above the blocks, a butterfly exchange takes the place
of a single task that would build the top and hand the proofs down: in round r,
the ``FANOUT`` blocks whose numbers differ only in digit r (to the base
``FANOUT``) swap the hashes of their subtrees, and every one of them computes
the common parent. After the last round each block knows the root and all
siblings on its way up. Missing blocks at the end of a tree are played by empty
ones, so that every exchange has ``FANOUT`` members.

Everything is hashed on the JVM. Only digests are shuffled, never texts, and no
group of rows is larger than a block, whatever the size of a language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.numbering import with_positions
from tradewind.workspace import checkpoint_root

FANOUT = 2
#: Levels of the tree that a block of leaves builds by itself.
BLOCK_LEVELS = 10

DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_PROOF = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*values), 256)


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to; equal to the manifest's root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * fanout + 1, fanout), ""), 256))


def _steps_up(place: Column, levels: Column, height: Column, fanout: int, block_levels: int) -> Column:
    """Siblings of the leaf at ``place`` of a block, one entry per level."""

    def step(level: Column) -> Column:
        nodes = F.element_at(levels, level + 1)
        node = F.floor(place / F.pow(F.lit(fanout), level)).cast("int")
        seat = node % fanout
        return F.struct(
            F.array_join(F.slice(nodes, node - seat + 1, seat), "").alias("left"),
            F.array_join(F.slice(nodes, node + 2, F.lit(fanout - 1) - seat), "").alias("right"),
        )

    return F.transform(F.slice(F.array(*[F.lit(i) for i in range(block_levels)]), F.lit(1), height), step)


def _exchange(blocks: DataFrame, rounds: int, fanout: int) -> DataFrame:
    """``(tree, block, root, upper)``: what each of ``blocks(tree, blocks, block, node)`` knows after all rounds."""
    own_rounds = sum([(F.col("blocks") > fanout**r).cast("int") for r in range(rounds)], F.lit(0))
    seats = F.element_at(F.array(*[F.lit(fanout**r) for r in range(rounds + 1)]), own_rounds + 1)
    copies = F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda i: F.col("block") + i * F.col("blocks"))
    held = (
        blocks.withColumn("seats", seats)
        .select("tree", "blocks", "block", "node", F.explode(F.filter(copies, lambda seat: seat < F.col("seats"))).alias("seat"))
        .select("tree", "blocks", "seat", F.when(F.col("seat") == F.col("block"), F.col("node")).alias("node"), F.expr(f"cast(array() as {_PROOF})").alias("upper"))
    )
    for r in range(rounds):
        digit = F.floor(F.col("seat") / fanout**r) % fanout
        mates = Window.partitionBy("tree", F.col("seat") - digit * fanout**r)
        swapped = held.withColumn("digit", digit).withColumn("group", F.sort_array(F.collect_list(F.struct("digit", "node")).over(mates)))

        def hashes(keep) -> Column:
            return F.array_join(F.transform(F.filter("group", keep), lambda m: m["node"]), "")

        step = F.struct(hashes(lambda m: m["digit"] < F.col("digit")).alias("left"), hashes(lambda m: m["digit"] > F.col("digit")).alias("right"))
        everyone = hashes(lambda m: F.lit(True))
        unfinished = F.col("blocks") > fanout**r
        held = swapped.select(
            "tree",
            "blocks",
            "seat",
            F.when(unfinished, F.when(everyone != "", F.sha2(everyone, 256))).otherwise(F.col("node")).alias("node"),
            F.when(unfinished, F.concat("upper", F.array(step))).otherwise(F.col("upper")).alias("upper"),
        )
    return held.where(F.col("seat") < F.col("blocks")).select("tree", F.col("seat").alias("block"), F.col("node").alias("root"), "upper")


def _build(leaves: DataFrame, fanout: int, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of leaves with their subtrees, and what each block knows about the tree above it."""
    size = fanout**block_levels
    placed = with_positions(leaves, ["tree"], ["place", "leaf"]).withColumn("block", F.floor(F.col("position") / size))
    counts = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves")).select(
        "tree",
        F.ceil(F.col("leaves") / size).alias("blocks"),
        sum([(F.col("leaves") > fanout**r).cast("int") for r in range(block_levels)], F.lit(0)).alias("height"),
    )
    members = placed.groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("position", "leaf", "row"))).alias("members"))
    climb = F.slice(F.array(*[F.lit(i) for i in range(block_levels)]), F.lit(1), F.col("height"))
    levels = F.aggregate(
        climb, F.array(F.col("members.leaf")), lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1), fanout)))
    )
    blocks = members.join(counts, "tree").withColumn("levels", levels).checkpoint()
    most = blocks.agg(F.max("blocks").alias("n")).first()["n"] or 1
    rounds = next(r for r in range(64) if fanout**r >= most)
    tops = blocks.select("tree", "blocks", "block", F.element_at(F.element_at("levels", -1), 1).alias("node"))
    return blocks, _exchange(tops, rounds, fanout).checkpoint()


def _proved(blocks: DataFrame, known: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """Every leaf of ``blocks`` with its whole proof and the further columns of ``known``."""
    proofs = F.transform(
        "members",
        lambda m, i: F.struct(
            m["leaf"].alias("leaf"), m["row"].alias("row"), _steps_up(i, F.col("levels"), F.col("height"), fanout, block_levels).alias("lower")
        ),
    )
    further = [c for c in known.columns if c not in ("tree", "block", "upper")]
    return (
        blocks.join(known, ["tree", "block"])
        .select("tree", *further, "upper", F.explode(proofs).alias("m"))
        .select("tree", *further, "m.leaf", "m.row", F.concat("m.lower", "upper").alias("proof"))
    )


def document_manifest(documents: DataFrame, keep: dict[str, Column] | None = None, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` of every document, and the columns ``keep`` computed from it.

    Documents are grouped by language, a null language coming first and
    languages following each other by their UTF-8 bytes. Within one, documents
    ascend by ``doc_id`` (nulls first) and equal ones by digest, so repeated
    rows each have a leaf. Null fields and empty texts have digests of their
    own. Further columns of the input are ignored. No documents: no rows.
    """
    checkpoint_root(documents.sparkSession)
    keep = keep or {}
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").alias("place"),
        row_digest([F.col(c) for c in DOCUMENT_FIELDS]).alias("leaf"),
        F.struct(F.col("doc_id").alias("doc_id"), *[c.alias(f"kept_{i}") for i, c in enumerate(keep.values())]).alias("row"),
    ).checkpoint()  # texts are hashed once, though range partitioning reads its input twice
    blocks, known = _build(leaves, fanout, block_levels)
    subroots = known.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("leaf"), F.struct(F.col("tree").alias("of")).alias("row")
    )
    top = _proved(*_build(subroots, fanout, block_levels), fanout, block_levels).select(
        F.col("row.of").alias("tree"), F.col("root").alias("dataset_root"), F.col("proof").alias("top")
    )
    known = known.join(top, "tree").withColumn("upper", F.concat("upper", "top")).drop("top")
    return _proved(blocks, known, fanout, block_levels).select(
        "row.doc_id",
        "leaf",
        F.col("root").alias("subroot"),
        F.col("dataset_root").alias("root"),
        "proof",
        *[F.col(f"row.kept_{i}").alias(name) for i, name in enumerate(keep)],
    )
