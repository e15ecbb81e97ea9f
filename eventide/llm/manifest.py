"""A hash tree over a dataset: what each document's hash is, and a proof that it belongs to the whole.

Documents are leaves.  Each source has a tree of its own over its documents in
order of their ids, and a last tree joins the sources' roots.  In every tree 16
consecutive nodes are hashed into one, level by level, until one is left.

A block of 4,096 consecutive leaves is hashed where it lies.  The blocks then
climb the rest of the tree by a butterfly exchange: in each round the 16 blocks
whose numbers differ in one digit swap the hashes that they have reached, and
each of them hashes all 16 into the next ancestor.  So every block knows every
hash beside its way to the root when it arrives there, and nothing has to be
sent down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.operators.ordering import number_rows, same
from eventide.session import work_dir

FANOUT = 16
#: Levels of the tree that are hashed inside one block of FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3

STEP = "array<struct<left:string,right:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and the value, or `-` for null."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _hash_blocks(leaves: DataFrame) -> DataFrame:
    """One row per tree and block: its leaves in order and `levels`, the hashes of each level."""
    size = FANOUT**BLOCK_LEVELS
    blocks = (leaves.groupBy("tree", F.expr(f"position div {size}").alias("place"),
                             F.expr(f"(leaves - 1) div {size} + 1").alias("places"))
              .agg(F.array_sort(F.collect_list(F.struct("position", "digest", "found", "doc_id"))).alias("leaves"))
              .withColumn("level_0", F.col("leaves.digest")))
    for level in range(BLOCK_LEVELS):
        # A tree of one block ends where one node is left; other blocks go on to the blocks' level.
        blocks = blocks.withColumn(f"level_{level + 1}", F.expr(f"""
            CASE WHEN places > 1 OR size(level_{level}) > 1 THEN
              transform(sequence(0, (size(level_{level}) - 1) div {FANOUT}),
                        run -> sha2(array_join(slice(level_{level}, run * {FANOUT} + 1, {FANOUT}), ''), 256)) END"""))
    names = [f"level_{level}" for level in range(BLOCK_LEVELS + 1)]
    return blocks.select("tree", "place", "places", "leaves", F.array_compact(F.array(*names)).alias("levels"))


def _climb(nodes: DataFrame, most: int) -> DataFrame:
    """The root of every node's tree, and `path`: the hashes left and right of its way there.

    `nodes` has the columns tree, place (from 0), places (nodes in the tree, at most
    `most`) and digest.  A round's exchange is one shuffle in groups of at most 16.
    """
    state = nodes.select("tree", "place", "places", "digest", F.array().cast(STEP).alias("path"))
    width = 1
    while width < most:
        # In a group, members differ in one digit of their place only.  The last subtree
        # of a tree may have fewer nodes than the others; each of them then takes several seats.
        group, seat = f"place div {width * FANOUT}", f"place % {width}"
        digit, held = f"place div {width} % {FANOUT}", f"least({width}, places - place div {width} * {width})"
        seats = f"sequence({seat}, if({digit} > 0, {width} - 1, {seat}), {held})"
        sent = state.withColumn("seat", F.explode(F.expr(seats)))
        peers = Window.partitionBy("tree", F.expr(group), "seat")
        swapped = sent.withColumn("peers", F.array_sort(F.collect_list(F.struct(F.expr(digit).alias("digit"), "digest")).over(peers)))
        joined = "array_join(transform(filter(peers, p -> {}), p -> p.digest), '')"
        step = (f"array(named_struct('left', {joined.format(f'p.digit < {digit}')}, "
                f"'right', {joined.format(f'p.digit > {digit}')}))")
        on = f"places > {width}"
        state = swapped.where(f"seat = {seat}").select(
            "tree", "place", "places",
            F.expr(f"if({on}, sha2({joined.format('true')}, 256), digest)").alias("digest"),
            F.expr(f"if({on}, concat(path, {step}), path)").alias("path"))
        width *= FANOUT
    return state.select("tree", "place", F.col("digest").alias("root"), "path")


def verify_documents(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Hash all documents into one tree, and check the texts of `found_text` against its root.

    `docs` needs the columns doc_id, source, lang, n_chars and text; `found_text` names
    the column with the texts as they are now, for instance from a copy.  Returns
    doc_id, leaf, subroot (of the source), root, proof_sha256 (hash of all hashes
    beside the way to the root), folded_root (what the found text and these hashes
    give) and verified (whether that is the root).

    Null values hash as null, unlike empty ones.  Rows without a source form a tree of
    their own, before the others.  Repeated ids are leaves side by side, in order of
    their hashes.  An empty table gives no rows, and extra columns are ignored.
    """
    folder = work_dir(docs.sparkSession, "manifest")
    read = docs.select("doc_id", F.col("source").cast("string").alias("tree"), "source", "lang", "n_chars", "text",
                       F.col(f"`{found_text}`").alias("found_text"))
    found = row_digest("doc_id", "source", "lang", "n_chars", "found_text")
    digest = row_digest("doc_id", "source", "lang", "n_chars", "text")
    hashed = read.select("tree", "doc_id", digest.alias("digest"),
                         F.when(~F.col("text").eqNullSafe(F.col("found_text")), found).alias("found"))
    leaves = number_rows(hashed, ["tree"], ["doc_id", "digest"], f"{folder}/leaves", total="leaves")
    _hash_blocks(leaves).write.parquet(f"{folder}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{folder}/blocks")

    tops = blocks.select("tree", "place", "places", F.expr("element_at(levels, -1)[0]").alias("digest"))
    _climb(tops, tops.agg(F.max("places")).first()[0] or 0).write.parquet(f"{folder}/sources")
    climbed = docs.sparkSession.read.parquet(f"{folder}/sources")
    sources = number_rows(climbed.where("place = 0").select("tree", F.col("root").alias("digest")),
                          [], ["tree"], f"{folder}/order", "place", "places")
    sources = sources.select(F.lit(0).alias("all"), "tree", "place", "places", "digest").persist()
    whole = _climb(sources.select(F.col("all").alias("tree"), "place", "places", "digest"), sources.count())
    whole = sources.select(F.col("tree").alias("source"), "place").join(
        whole.select("place", F.col("root").alias("whole_root"), F.col("path").alias("last_path")), "place").drop("place")

    upper = climbed.join(whole, climbed["tree"].eqNullSafe(whole["source"])).select(
        F.col("tree").alias("of_tree"), F.col("place").alias("of_place"), F.col("root").alias("subroot"),
        F.col("whole_root").alias("root"), F.concat("path", "last_path").alias("path"))
    placed = blocks.join(upper, same(blocks, upper, {"tree": "of_tree", "place": "of_place"}))
    # What stands beside a leaf's ancestor in its run of 16, on each level below the block's top.
    at = f"i div cast(pow({FANOUT}, level) AS INT)"
    inner = f"""transform(slice(levels, 1, size(levels) - 1), (nodes, level) -> named_struct(
        'left', array_join(slice(nodes, {at} div {FANOUT} * {FANOUT} + 1, {at} % {FANOUT}), ''),
        'right', array_join(slice(nodes, {at} + 2, {FANOUT} - 1 - {at} % {FANOUT}), '')))"""
    folded = f"""transform(leaves, (leaf, i) -> aggregate(concat({inner}, path),
        named_struct('beside', '', 'digest', coalesce(leaf.found, leaf.digest)),
        (done, step) -> named_struct('beside', concat(done.beside, step.left, step.right),
                                     'digest', sha2(concat(step.left, done.digest, step.right), 256)),
        done -> named_struct('doc_id', leaf.doc_id, 'leaf', leaf.digest,
                             'proof_sha256', sha2(done.beside, 256), 'folded_root', done.digest)))"""
    rows = placed.select("subroot", "root", F.explode(F.expr(folded)).alias("r"))
    return rows.select("r.doc_id", "r.leaf", "subroot", "root", "r.proof_sha256", "r.folded_root",
                       (F.col("r.folded_root") == F.col("root")).alias("verified"))
