"""Even shards that keep linked documents together, by balanced label propagation.

Documents with the same link value (for example the digest of their text) form
a group that goes to one shard as a whole.  The driver sees only how many groups
there are of each size and plans, largest first, how many each shard takes.

Groups that share other values, such as lines, are neighbours.  In rounds of
joins every value tells how many hold it in each shard, every group wishes to be
where most of its neighbours are, and groups move as far as the shards' quotas
allow: in exchange for others, or into free room.  The rounds end when they no
longer bring neighbours together.  Documents without neighbours fill the gaps
at the end, which makes the counts of any two shards differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut, join_groups
from corpusmeter.sources.tables import read_table

SHARDS = 16
BUCKET_ROWS = 500_000
LEAST_BUCKETS = 1024  # ranges of a shard that are numbered side by side
MOVABLE = 1000  # a group moves if a shard could hold this many like it
LEAST_GAIN = 0.05  # by which a round must bring neighbours together, else it is the last
LINE_LENGTH = 20  # code points of a line that links the documents that hold it


def _pack(classes: list[tuple[int, int, int]], quota: list[int], reserved: int, stay: bool) -> tuple[int, list]:
    """How many groups that fit in a shard are split, and per class ``(size, wish, ends, shards)``.

    ``classes`` has ``(size, wish, groups)``.  The groups of a class up to the
    first end go to the first shard, and so on.  Groups without a place get
    numbers above the shards.  The first ``reserved`` shards take no groups."""
    room = [0] * reserved + quota[reserved:]
    plan, split, unplaced = [], 0, len(quota)
    for size, wish, groups in sorted(classes, reverse=True):
        ends, shards, done = [], [], 0
        for s in sorted(range(len(room)), key=lambda s: (not stay or s != wish, room[s])):
            taken = min(groups - done, room[s] // size)
            if taken:
                room[s] -= taken * size
                done += taken
                ends.append(done)
                shards.append(s)
        split += (groups - done) * (size <= quota[0])
        for done in range(done + 1, groups + 1):
            ends.append(done)
            shards.append(unplaced)
            unplaced += 1
        plan.append((size, wish, ends, shards))
    return split, plan


def _place(groups: DataFrame, quota: list[int], buckets: int) -> DataFrame:
    """The shard of each group ``(_group, _n, _wish)``, or a number above the shards for one to be split."""
    groups = groups.withColumn("_bucket", F.pmod(F.xxhash64("_group", F.lit(1)), F.lit(buckets)))
    counts = cut(groups.groupBy("_n", "_wish", "_bucket").agg(F.count(F.lit(1)).alias("_groups")))
    classes = [tuple(r) for r in counts.groupBy("_n", "_wish").agg(F.sum("_groups")).collect()]
    # Whole shards for the groups larger than one keep these together, unless others would be split for it.
    large = min(len(quota), sum(n * (size // quota[0]) for size, _, n in classes if size > quota[0]))
    _, plan = min((_pack(classes, quota, *how) for how in ((large, True), (0, True), (0, False))), key=lambda x: x[0])
    plan = groups.sparkSession.createDataFrame(plan, "_n long, _wish int, _ends array<long>, _to array<int>")
    before = Window.partitionBy("_n", "_wish").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_n", "_wish", "_bucket", F.coalesce(F.sum("_groups").over(before), F.lit(0)).alias("_before"))
    nth = F.col("_before") + F.row_number().over(Window.partitionBy("_n", "_wish", "_bucket").orderBy("_group"))
    numbered = groups.join(offsets, ["_n", "_wish", "_bucket"]).withColumn("_nth", nth).join(F.broadcast(plan), ["_n", "_wish"])
    shard = F.expr("element_at(_to, size(filter(_ends, e -> e < _nth)) + 1)")
    return cut(numbered.select("_group", "_n", shard.alias("_shard")))


def _neighbours(rows: DataFrame, shared: str) -> DataFrame:
    """``(_group, _value, _m)``: the values that at least two groups hold, and how many do."""
    links = cut(rows.where("_group IS NOT NULL").select("_group", F.explode(shared).alias("_value")).distinct())
    values = cut(links.groupBy("_value").agg(F.count(F.lit(1)).alias("_m")).where("_m > 1"))
    return cut(join_groups(links, values, "_value", "_m"))


def _allowed(flows: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, float]]:
    """What share of the rows that wish to go from one shard to another may do so:
    as many as come the other way, and as many more as the shard has room for."""
    left = {(a, b): n - min(n, flows.get((b, a), 0)) for (a, b), n in flows.items()}
    waiting = [sum(n for (_, b), n in left.items() if b == s) for s in range(len(room))]
    return [(a, b, (n - left[a, b] + left[a, b] * min(1.0, max(room[b], 0) / max(waiting[b], 1))) / n) for (a, b), n in flows.items()]


def _wishes(held: DataFrame) -> DataFrame:
    """How much its values draw each group to each shard, from rows that list the shards of a value (``_near``) and its groups there (``_k``).

    The lists are shuffled whole, as those of one value are alike and compress well; sums by group then need no other shuffle."""
    near = held.repartition("_group").select("_group", "_n", "_shard", "_m", F.inline(F.arrays_zip("_near", "_k")).alias("_near", "_k"))
    # A value counts the same however many hold it, and a group does not count itself.
    weight = F.sum((F.col("_k") - (F.col("_near") == F.col("_shard")).cast("int")) / (F.col("_m") - 1))
    return near.groupBy("_group", "_n", "_shard", "_near").agg(weight.alias("_w"))


def _propagate(groups: DataFrame, links: DataFrame, quota: list[int], unlinked: dict[int, int]) -> DataFrame:
    """Move the groups ``(_group, _n, _shard)`` towards their neighbours; ``unlinked`` rows take up room in the shards."""
    before, turn = 0.0, 0
    totals = links.agg(F.count(F.lit(1)), F.max("_m")).first()
    while True:
        held = links.join(groups, "_group")
        votes = held.groupBy("_value", "_m", "_shard").agg(F.count(F.lit(1)).cast("int").alias("_k"))
        votes = votes.groupBy("_value", "_m").agg(F.collect_list(F.struct("_shard", "_k")).alias("_votes"))  # one for each shard at most
        votes = cut(votes.select("_value", "_m", F.col("_votes._shard").alias("_near"), F.col("_votes._k").alias("_k")))
        held = join_groups(held.drop("_m"), votes, "_value", "_m", totals=totals).select("_group", "_n", "_shard", "_m", "_near", "_k")
        wishes = _wishes(held)
        best = F.max(F.struct("_w", F.xxhash64("_group", "_near"), "_near"))
        own = F.coalesce(F.sum(F.when(F.col("_near") == F.col("_shard"), F.col("_w"))), F.lit(0.0))
        state = cut(wishes.groupBy("_group", "_n", "_shard").agg(best.alias("_best"), own.alias("_own")).select(
            "_group", "_n", "_shard", "_own",
            F.when((F.col("_best._w") > F.col("_own")) & (F.col("_n") * MOVABLE <= max(quota[0], MOVABLE)), F.col("_best._near")).alias("_to")))
        sums = state.groupBy("_shard", "_to").agg(F.sum("_n").alias("n"), F.sum("_own").alias("own")).collect()
        together = sum(r.own for r in sums)
        flows = {(r["_shard"], r["_to"]): r.n for r in sums if r["_to"] is not None and r["_shard"] < len(quota)}
        if not flows or (turn and together < before * (1 + LEAST_GAIN)):
            return groups if together < before else state.select("_group", "_n", "_shard")
        room = [q - unlinked.get(s, 0) - sum(r.n for r in sums if r["_shard"] == s) for s, q in enumerate(quota)]
        # The round is a column and not part of the code, which is therefore compiled once for all rounds.
        moves = groups.sparkSession.createDataFrame([(*x, turn) for x in _allowed(flows, room)], "_shard int, _to int, _share double, _turn int")
        draw = F.pmod(F.xxhash64("_group", "_turn"), F.lit(1 << 30)) / (1 << 30)
        moved = state.join(F.broadcast(moves), ["_shard", "_to"], "left")
        before, turn = together, turn + 1
        groups = moved.select("_group", "_n", F.when(draw < F.col("_share"), F.col("_to")).otherwise(F.col("_shard")).alias("_shard"))


def balanced_shards(docs: DataFrame, link: str, id_col: str = "doc_id", shards: int = SHARDS, shared: str | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place in the shard (from 0, without gaps).

    Any number of rows may share a ``link``.  A group is split only if it is
    larger than a shard, or if no shard has room for it after the larger ones;
    there are few of these, a small multiple of the shards.  ``shared`` names an
    array of further values; groups that have some in common are drawn to the
    same shard.  Null links have no neighbours.  Null ids and repeated rows are
    rows like any other.  Existing columns named ``shard`` and ``slot`` are
    replaced, all others kept; names that start with an underscore are reserved."""
    rows = docs.withColumn("_key", F.xxhash64(F.col(id_col), F.col(link)))
    home = F.pmod(F.xxhash64("_key"), F.lit(shards)).cast("int")
    rows = rows.withColumn("_group", F.when(F.col(link).isNotNull(), F.xxhash64(link)))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    buckets = max(LEAST_BUCKETS, total // BUCKET_ROWS)
    held = rows.where("_group IS NOT NULL").groupBy("_group", home.alias("_home")).agg(F.count(F.lit(1)).alias("_k"))
    most = F.max(F.struct("_k", F.xxhash64("_group", "_home"), "_home"))["_home"]
    groups = cut(held.groupBy("_group").agg(F.sum("_k").alias("_n"), most.alias("_wish")))
    placed = _place(groups.where("_n > 1"), quota, buckets)
    if shared:
        links = _neighbours(rows, shared)
        linked = cut(links.select("_group").distinct())
        alone = groups.where("_n = 1").join(linked, "_group", "left_semi").select("_group", "_n", F.col("_wish").alias("_shard"))
        unlinked = placed.join(linked, "_group", "left_anti")
        loads = {r[0]: r[1] for r in unlinked.groupBy("_shard").agg(F.sum("_n")).collect()}
        drawn = _propagate(cut(placed.join(linked, "_group", "left_semi").unionByName(alone)), links, quota, loads)
        placed = cut(unlinked.unionByName(drawn))
    rows = join_groups(rows, placed, "_group", "_n", "left")

    # A shard is numbered from its largest groups to single rows, and the rows of a group that is not large follow each other.
    large = F.coalesce(F.col("_n") > max(quota[0] // buckets, 1), F.lit(False))
    third = buckets // 3
    part = F.when(large, F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(third))).otherwise(
        F.when(F.col("_n") > 1, F.lit(third)).otherwise(2 * third) + F.pmod(F.xxhash64(F.when(F.col("_n") > 1, F.col("_group")).otherwise(F.col("_key")), F.lit(1)), F.lit(third)))
    rows = rows.withColumns({"_shard": F.coalesce("_shard", F.lit(-1)), "_bucket": part})
    counts = cut(rows.groupBy("_shard", "_bucket").agg(F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    in_shard = {r[0]: r[1] for r in counts.groupBy("_shard").agg(F.sum("_rows")).collect()}
    # Groups to be split, rows above a quota and then rows without neighbours queue up for the free slots, the largest gap first.
    keeps = {s: quota[s] if 0 <= s < shards else 0 for s in in_shard}
    queue, waiting, gaps, free = {}, 0, [], 0
    for s in sorted((s for s in in_shard if s >= 0), reverse=True) + [-1]:
        queue[s] = waiting - keeps.get(s, 0)
        waiting += max(in_shard.get(s, 0) - keeps.get(s, 0), 0)
    for s in sorted(range(shards), key=lambda s: in_shard.get(s, 0) - quota[s]):
        if in_shard.get(s, 0) < quota[s]:
            gaps.append((free, s, in_shard.get(s, 0)))
            free += quota[s] - in_shard.get(s, 0)
    number = F.col("_before") + F.row_number().over(Window.partitionBy("_shard", "_bucket").orderBy("_group", "_key")) - 1
    placed = rows.join(F.broadcast(offsets), ["_shard", "_bucket"]).withColumn("_nth", number)
    kept, turn = F.lit(0), F.lit(0)
    for s, start in queue.items():
        kept = F.when(F.col("_shard") == s, keeps.get(s, 0)).otherwise(kept)
        turn = F.when(F.col("_shard") == s, F.col("_nth") + start).otherwise(turn)
    shard, slot = F.lit(0), F.lit(0).cast("long")
    for start, s, taken in gaps:
        shard = F.when(F.col("_turn") >= start, s).otherwise(shard)
        slot = F.when(F.col("_turn") >= start, F.col("_turn") - start + taken).otherwise(slot)
    found = placed.withColumns({"_stays": F.col("_nth") < kept, "_turn": turn}).withColumns({
        "shard": F.when(F.col("_stays"), F.col("_shard")).otherwise(shard).cast("int"),
        "slot": F.when(F.col("_stays"), F.col("_nth")).otherwise(slot).cast("long")})
    return found.select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


def line_hashes(text: str) -> Column:
    """The hashes of the different longer lines of a text, which link the documents that share them."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1), lambda line: F.length(line) >= LINE_LENGTH)
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together and texts with common lines near each other."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    narrow = cut(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("link"), line_hashes("text").alias("lines")))
    return balanced_shards(narrow, "link", shared="lines").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
