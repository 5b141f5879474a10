"""An exact Jaccard self-join of documents on word shingles, by prefix trees.

1. Documents with equal sets of shingles are merged, so that copies cost nothing more.
2. A set with too many shingles that no other text has can't link, and drops out. That is most of a corpus.
3. The others are put in one global order, by frequency. Linked sets must share one of their rarest shingles.
4. Sets that do are brought together in tiles of bounded size. In each, one side is stored in a prefix tree and
   the other walks it. A tile returns one row per set, never pairs. In a large family, the sets whose overlap with
   its common text already proves their links are not compared with each other.
5. Connected components join the tiles' findings.

Shingles and texts are compared by 64-bit hashes, and whole sets by 128-bit ones.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    segment_ids,
    run_offsets,
    segment_sums,
    to_binary,
)
from stallbook.llm.prefix_tree import PrefixTree
from stallbook.llm.staging import (
    DOC_KEY,
    StagedTable,
    corpus_order,
    doc_key_columns,
    join_salted,
    stage,
    stage_counts,
    filter_by_annotations,
    with_annotations,
)
from stallbook.llm.words import (
    WHITESPACE_TABLE,
    HashedTexts,
    distinct,
    hash_words,
    mix64,
    hash_ngrams,
    to_utf8,
)
from stallbook.llm.workers import map_texts
from stallbook.operators.graph import connected_components

_SHINGLES_PER_BUCKET = 1_500_000
_MIN_BUCKETS = 128
_SHINGLES_PER_BLOCK_SET = 512
_MULTIPLE_DOCS = 0
# A rank has 9 bits for the class of frequency, and room for the serial numbers of two million partitions.
_CLASSES_PER_DOUBLING = 8
_SERIAL_BITS = 54
_IS_SKEWED = "blocks > 1 AND other_blocks > 1"


def find_near_duplicate_groups(
    docs: DataFrame,
    n: int = 5,
    min_percent: int = 75,
    count_links: bool = True,
    block_sets: int = 512,
) -> DataFrame:
    """Link documents whose sets of ``n``-word shingles have a Jaccard similarity of ``min_percent`` or more.

    Returns per row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id that links reach),
    ``is_linked``, ``is_first`` (the document that names the component) and, with ``count_links``, ``n_links`` (the
    other rows that it links with). Counting is linear in the members of a family that stay close to its common
    text, but each looser member is compared with all. The components alone are just as exact and don't cost that.

    Words are split at ASCII white space, with A-Z lower-cased. A text of fewer than ``n`` words is one shingle,
    and a null or blank one links with nothing. Repeated rows link like any copies. A null id links too, but names
    a component only if all its ids are null. A tile has about ``block_sets`` sets on each side.
    """
    texts = docs.select(*doc_key_columns(), "text")
    schema = "doc_id long, text_hash long, size long, fingerprint binary"
    members = stage(
        map_texts(texts, partial(_compute_fingerprints, n=n), schema),
        shingles=F.sum("size"),
    )
    merged = members.rows.filter("size > 0").groupBy("fingerprint", "size")
    sets = merged.agg(
        F.count("*").alias("copies"), F.min(corpus_order()).alias("first")
    )
    sets = stage(
        sets.withColumn("set_id", F.monotonically_increasing_id()), members
    ).rows

    contenders = (
        sets.select("first.doc_id", "first.text_hash", "set_id", "size", "copies")
        .join(
            _count_shared_shingles(texts, n, members.measures["shingles"] or 0),
            "text_hash",
        )
        .filter(f"100 * shared >= {min_percent} * size")
    )
    ordered = _build_ordered_sets(
        docs, stage(contenders.drop("shared"), members), n, min_percent
    )
    found = _links(ordered, min_percent, count_links, block_sets)
    groups = _build_document_results(members, sets, found)
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One unchanged row for each component of ``similar_groups``: that with the smallest id. Wordless rows all stay."""
    linked = find_near_duplicate_groups(docs, count_links=False, **options).filter(
        "is_linked"
    )
    grouped = linked.groupBy(*DOC_KEY, "is_first").count()
    surplus = stage(
        grouped.filter("NOT is_first OR count > 1"), repeated=F.count_if("is_first")
    )
    single = filter_by_annotations(docs, surplus, lambda found: found.isNull())
    if not surplus.measures["repeated"]:
        return single
    repeated = filter_by_annotations(docs, surplus, lambda found: found["is_first"])
    rows = repeated.select(*doc_key_columns(), F.struct("*").alias("row"))
    one_each = rows.groupBy(*DOC_KEY).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return single.union(one_each.select("row.*"))


def _hash_shingles(batch: pa.RecordBatch, n: int) -> HashedTexts:
    return hash_ngrams(hash_words(to_utf8(batch["text"]), WHITESPACE_TABLE), n)


def _compute_fingerprints(batch: pa.RecordBatch, n: int) -> pa.RecordBatch:
    values, bounds = distinct(_hash_shingles(batch, n))
    halves = np.column_stack(
        [segment_sums(mix64(values), bounds), segment_sums(mix64(~values), bounds)]
    )
    fingerprints = to_binary(halves.ravel(), 2 * np.arange(len(bounds)))
    identities = {name: batch[name] for name in DOC_KEY}
    return pa.record_batch(
        identities | {"size": np.diff(bounds), "fingerprint": fingerprints}
    )


def _count_shared_shingles(texts: DataFrame, n: int, total: int) -> DataFrame:
    """For each ``text_hash``, an upper bound on its shingles that another text has too.

    Shingles that are shared within a batch of texts are counted on the spot and go on once, without a holder, so a
    hot one swamps no bucket. The others meet in their buckets. This is the only shuffle of all shingles, so they
    travel packed, as a bucket and 32 more bits. A clash of those only raises the bound.
    """
    buckets = max(-(-total // _SHINGLES_PER_BUCKET), _MIN_BUCKETS)

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_hashes, rows = np.unique(batch["text_hash"].to_numpy(), return_index=True)
        values, bounds = distinct(_hash_shingles(batch.take(rows), n))
        keys, holders, is_shared = _flag_shared_keys(
            (values >> 32) % buckets << 32 | values & 0xFFFFFFFF, segment_ids(bounds)
        )
        counts = np.column_stack(
            [text_hashes, np.bincount(holders[is_shared], minlength=len(rows))]
        )
        is_sent = ~is_shared
        is_sent[run_offsets(keys)[:-1]] = True
        keys = keys[is_sent]
        holders = np.where(is_shared, _MULTIPLE_DOCS, text_hashes[holders])[is_sent]
        # With each text's keys side by side, the repeated holders compress to almost nothing.
        order = np.argsort(keys >> 32 << 32 | holders.astype(np.uint32))
        cuts = run_offsets(keys >> 32)
        return pa.record_batch(
            {
                "bucket": (keys[cuts[:-1]] >> 32).view(np.int64),
                "keys": to_binary(keys[order].astype(np.uint32), cuts),
                "holders": to_binary(holders[order], cuts),
                "counts": to_binary(
                    counts.ravel(),
                    2 * np.linspace(0, len(counts), len(cuts), dtype=int),
                ),
            }
        )

    def count(bucket: pa.Table) -> pa.Table:
        types = {"keys": np.uint32, "holders": np.int64, "counts": np.int64}
        keys, holders, carried = (
            from_binary(bucket[name].combine_chunks(), types[name])[0] for name in types
        )
        _, holders, is_shared = _flag_shared_keys(keys, holders)
        found = np.unique(
            holders[is_shared & (holders != _MULTIPLE_DOCS)], return_counts=True
        )
        return pa.table(
            list(np.hstack([found, carried.reshape(-1, 2).T])), ["text_hash", "shared"]
        )

    # Sorting gives a retried task the same batches as the one that it replaces.
    in_order = texts.select("text_hash", "text").sortWithinPartitions("text_hash")
    dealt = map_texts(
        in_order,
        deal,
        "bucket long, keys binary, holders binary, counts binary",
        size=4 << 20,
    )
    counted = dealt.groupBy("bucket").applyInArrow(count, "text_hash long, shared long")
    return counted.groupBy("text_hash").agg(F.sum("shared").alias("shared"))


def _flag_shared_keys(
    keys: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys in order, their holders, and whether each key has more than one holder."""
    order = np.argsort(keys)
    keys, holders = keys[order], holders[order]
    runs = segment_ids(run_offsets(keys))
    is_shared = np.zeros(len(keys), bool)
    is_shared[runs[1:][(keys[1:] == keys[:-1]) & (holders[1:] != holders[:-1])]] = True
    return keys, holders, is_shared[runs]


def _build_ordered_sets(
    docs: DataFrame, contenders: StagedTable, n: int, min_percent: int
) -> StagedTable:
    """Each set's ``shingles`` that other contenders have too, rarest first.

    From here on a shingle is its rank: its class of frequency above a serial number. That one integer gives the
    global order and, unlike a hash, compresses in every later shuffle.
    """

    def shingle(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, bounds = distinct(_hash_shingles(batch, n))
        shingles = pa.ListArray.from_arrays(bounds, values.view(np.int64))
        return pa.record_batch({"set_id": batch["set_id"], "shingles": shingles})

    chosen = with_annotations(
        docs.select("doc_id", "text"),
        contenders,
        lambda found: {"set_id": found["set_id"]},
    )
    sets = stage(
        map_texts(
            chosen.filter("set_id IS NOT NULL"),
            shingle,
            "set_id long, shingles array<long>",
        )
    )
    postings = sets.rows.selectExpr("set_id", "explode(shingles) AS shingle")
    frequencies = (
        postings.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    )
    rank = (
        F.shiftleft(F.floor(_CLASSES_PER_DOUBLING * F.log2("n")), _SERIAL_BITS)
        + F.monotonically_increasing_id()
    )
    ordered = (
        join_salted(
            postings,
            stage_counts(frequencies.withColumn("rank", rank), sets),
            ["shingle"],
        )
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_set("rank")).alias("shingles"))
        .join(contenders.for_join.select("set_id", "copies", "size"), "set_id")
    )
    return stage(ordered.filter(f"100L * size(shingles) >= {min_percent} * size"), sets)


def _links(
    ordered: StagedTable, min_percent: int, count_links: bool, block_sets: int
) -> DataFrame:
    """Every set's links or, unless they are counted, enough of them to join up the components."""

    def compare(
        visits: StagedTable, meetings: StagedTable, every_tile: bool
    ) -> DataFrame:
        tiles = _seats(visits, meetings, ordered.rows, every_tile).groupBy(
            "low", "high"
        )
        schema = "set_id long, root long, links long"
        return stage(
            tiles.applyInArrow(lambda tile: _join_tile(tile, min_percent), schema)
        ).rows

    visits = _visits(ordered, min_percent)
    meetings = _plan_partition_pairs(visits, block_sets)
    if meetings.rows.filter(_IS_SKEWED).isEmpty():
        return compare(visits, meetings, every_tile=True)
    if count_links:
        cores = _find_cliques(visits, meetings, ordered, min_percent)
        found = _compute_clique_links(cores)
        rest = _repartition_cliques(visits, meetings, cores)
    else:
        found = compare(visits, meetings, every_tile=False)
        rest = _get_remaining_assignments(
            visits, meetings, _find_components(found), block_sets
        )
    return found.union(
        compare(rest, _plan_partition_pairs(rest, block_sets), every_tile=True)
    )


def _visits(ordered: StagedTable, min_percent: int) -> StagedTable:
    """Give each set a ``home``, and list every ``other`` home, its own included, where it may have a link.

    A set's home is named after the first holder of its most widely held prefix shingle. A family of near copies so
    gathers in one or a few homes, and is compared once rather than once for every shingle that it shares.
    """
    prefix = f"slice(shingles, 1, int(size(shingles) - ({min_percent} * size + 99) DIV 100 + 1))"
    entries = f"transform({prefix}, (shingle, at) -> struct(shingle AS shingle, size(shingles) - at AS remaining))"
    postings = ordered.rows.selectExpr("set_id", "size", f"inline({entries})")
    lists = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("set_id").alias("leader")
    )
    lists = stage_counts(lists.filter("n > 1"), ordered)
    gathered = join_salted(postings, lists, ["shingle"]).groupBy("set_id", "size")
    housed = gathered.agg(
        F.min(F.struct(-F.col("n"), "leader"))["leader"].alias("home"),
        F.collect_list(F.struct("shingle", "remaining")).alias("entries"),
    )
    housed = stage(housed, ordered).rows.selectExpr(
        "set_id", "size", "home", "inline(entries)"
    )
    hosts = housed.groupBy("shingle", F.col("home").alias("other")).agg(
        F.count("*").alias("hosts"),
        F.min("size").alias("least_size"),
        F.max("remaining").alias("most_remaining"),
    )
    # From their first common shingle on, both sets must have enough left for the overlap that their sizes need.
    may_link = f"least(remaining, most_remaining) * {100 + min_percent}L >= {min_percent} * (size + least_size)"
    visits = join_salted(
        housed, stage(hosts, ordered), ["shingle"], counts=lists
    ).filter("home <> other OR hosts > 1")
    return stage(
        visits.filter(may_link).select("set_id", "size", "home", "other").distinct(),
        ordered,
    )


def _plan_partition_pairs(visits: StagedTable, block_sets: int) -> StagedTable:
    """Both sides of each meeting of two homes, with the number of ``blocks`` that each is cut into."""
    needed = F.ceil(
        F.greatest(F.count("*"), F.sum("size") / _SHINGLES_PER_BLOCK_SET) / block_sets
    )
    blocks = F.least(needed, F.count("*")).alias("blocks")
    sides = visits.rows.groupBy("home", "other").agg(F.count("*").alias("n"), blocks)
    facing = sides.selectExpr(
        "other AS home", "home AS other", "n AS other_n", "blocks AS other_blocks"
    )
    return stage_counts(
        sides.join(facing, ["home", "other"]).filter("home <> other OR n > 1"), visits
    )


def _find_cliques(
    visits: StagedTable, meetings: StagedTable, ordered: StagedTable, min_percent: int
) -> StagedTable:
    """The visitors of each crowded meeting that are so close to its common text that any two of them link.

    The common text is the shingles that most visitors have, so it is shorter than two average sets. Two sets overlap
    in at least what each has of it, less its size. A member of the core brings its own half of the overlap needed.
    """
    meeting = ["low", "high"]
    crowded = join_salted(visits.rows, meetings, ["home", "other"]).filter(_IS_SKEWED)
    visitors = crowded.selectExpr(
        "set_id",
        "home",
        "other",
        "least(home, other) AS low",
        "greatest(home, other) AS high",
        "IF(home = other, n, n + other_n) AS n",
    ).join(ordered.rows, "set_id")
    holders = visitors.select(
        *meeting, "n", F.explode("shingles").alias("shingle")
    ).groupBy(*meeting, "n", "shingle")
    texts = (
        holders.count()
        .filter("2 * count > n")
        .groupBy(*meeting, "n")
        .agg(F.collect_list("shingle").alias("common"))
    )
    twice_brought = "2L * size(array_intersect(shingles, common)) - size(common)"
    close = join_salted(
        visitors.drop("n"), stage_counts(texts, visits), meeting
    ).filter(f"({twice_brought}) * {100 + min_percent} >= {2 * min_percent} * size")
    return stage(close.select("set_id", "copies", "home", "other"), ordered)


def _compute_clique_links(cores: StagedTable) -> DataFrame:
    """What the tiles between two facing cores would find, worked out from their totals."""
    sides = cores.rows.groupBy("home", "other").agg(
        F.count("*").alias("n"),
        F.sum("copies").alias("total"),
        F.min("set_id").alias("lowest"),
    )
    facing = sides.selectExpr(
        "other AS home",
        "home AS other",
        "total AS other_total",
        "lowest AS other_lowest",
    )
    met = join_salted(
        cores.rows,
        stage_counts(sides.join(facing, ["home", "other"]), cores),
        ["home", "other"],
    )
    links = "other_total - IF(home = other, copies, 0) AS links"
    return met.selectExpr(
        "set_id", "least(lowest, other_lowest) AS root", links
    ).filter("links > 0")


def _repartition_cliques(
    visits: StagedTable, meetings: StagedTable, cores: StagedTable
) -> StagedTable:
    """The visits that remain when each core becomes a home of its own, which doesn't meet the core that it faces."""
    members = cores.for_join.selectExpr("set_id", "home", "other", "true AS in_core")
    pending = (
        join_salted(visits.rows, meetings, ["home", "other"])
        .join(members, ["set_id", "home", "other"], "left")
        .fillna(False, ["in_core"])
        .selectExpr(
            "*",
            f"explode(IF({_IS_SKEWED} AND NOT in_core, array(false, true), array(false))) AS to_core",
        )
    )
    homes = {
        "home": F.xxhash64("home", "other", "in_core"),
        "other": F.xxhash64("other", "home", "to_core"),
    }
    return stage(pending.withColumns(homes).select(visits.rows.columns), visits)


def _get_remaining_assignments(
    visits: StagedTable, meetings: StagedTable, components: DataFrame, block_sets: int
) -> StagedTable:
    """The visits that crowded meetings still need after every block has met the other side's first.

    A component that fills a block by now becomes a home of its own, which meets all the others but not itself.
    """
    crowded = (
        join_salted(visits.rows, meetings, ["home", "other"])
        .filter(_IS_SKEWED)
        .select(visits.rows.columns)
    )
    labelled = stage(crowded.join(components, "set_id", "left"), visits).rows
    side = ["home", "other", "component"]
    sizes = (
        labelled.filter("component IS NOT NULL")
        .groupBy(side)
        .agg(F.count("*").alias("n"))
    )
    families = stage_counts(sizes.filter(F.col("n") >= block_sets), visits)
    leftovers = meetings.rows.filter(_IS_SKEWED).selectExpr(
        "home", "other", "bigint(NULL) AS component"
    )
    facing = stage(
        families.rows.select(side)
        .union(leftovers)
        .toDF("other", "home", "other_family"),
        visits,
    )
    pending = (
        join_salted(labelled.fillna(-1, ["component"]), families, side, "left")
        .withColumn("family", F.expr("IF(n IS NULL, NULL, component)"))
        .join(facing.for_join, ["home", "other"])
        .filter("(family = other_family) IS NOT TRUE")
    )
    homes = {
        "home": F.xxhash64("home", "other", "family"),
        "other": F.xxhash64("other", "home", "other_family"),
    }
    return stage(pending.withColumns(homes).select(visits.rows.columns), visits)


def _seats(
    visits: StagedTable, meetings: StagedTable, ordered: DataFrame, every_tile: bool
) -> DataFrame:
    """Seat each set at every tile of its block, or only at those that have a first block on one side."""
    last_tile = (
        "other_blocks - 1" if every_tile else "IF(block = 0, other_blocks - 1, 0)"
    )
    seated = (
        join_salted(visits.rows.drop("size"), meetings, ["home", "other"])
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
        .join(ordered, "set_id")
        .selectExpr("*", f"explode(sequence(0L, {last_tile})) AS other_block")
    )
    mine = "array(home, block)"
    theirs = "array(other, other_block)"
    return seated.selectExpr(
        *ordered.columns,
        f"least({mine}, {theirs}) AS low",
        f"greatest({mine}, {theirs}) AS high",
        f"{mine} <= {theirs} AS is_stored",
        f"{mine} >= {theirs} AS is_probe",
    )


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """For each linked set, the rows that it ``links`` with here and the lowest set that these links reach."""
    tile = tile.sort_by("set_id")
    set_ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    stored, probes = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_stored", "is_probe")
    )
    bounds = lengths_to_offsets(pc.list_value_length(tile["shingles"]).to_numpy())

    # The tree reads the global order backwards, so that sets share the path of their commonest shingles.
    vocabulary, numbers = np.unique(
        -pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    paths = [path[::-1] for path in np.split(numbers, bounds[1:-1])]
    tree = PrefixTree(len(vocabulary))
    for member in stored.tolist():
        tree.insert(member, paths[member], int(sizes[member]))

    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    is_self_join = np.array_equal(stored, probes)
    for member, found in tree.similar(
        [paths[probe] for probe in probes], sizes[probes], min_percent
    ):
        partners = found[found > member] if is_self_join else probes[found]
        links[member] += copies[partners].sum()
        links[partners] += copies[member]
        is_reached = np.zeros(len(tile), bool)
        is_reached[roots[partners]] = is_reached[roots[member]] = True
        roots[is_reached[roots]] = is_reached.argmax()
    return pa.table({"set_id": set_ids, "root": set_ids[roots], "links": links}).filter(
        links > 0
    )


def _find_components(found: DataFrame) -> DataFrame:
    return connected_components(found.select("set_id", "root")).toDF(
        "set_id", "component"
    )


def _build_document_results(
    members: StagedTable, sets: DataFrame, found: DataFrame
) -> DataFrame:
    linked = (
        found.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(found), "set_id")
    )
    linked = stage(linked.join(sets.select("set_id", "first"), "set_id"), members)
    leaders = linked.rows.groupBy("component").agg(
        F.count("*").alias("n"), F.min("first").alias("leader")
    )
    led = join_salted(linked.rows, stage_counts(leaders, linked), ["component"]).select(
        "set_id", "links", "leader"
    )
    results = sets.join(led, "set_id", "left").selectExpr(
        "fingerprint",
        "copies AS n",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(leader, first) AS leader",
    )
    results = stage_counts(results.filter("n_links > 0"), members)
    worded = join_salted(
        members.rows.filter("size > 0"), results, ["fingerprint"], "left"
    )
    leader = F.coalesce("leader", corpus_order())
    return worded.unionByName(
        members.rows.filter("size = 0"), allowMissingColumns=True
    ).select(
        *DOC_KEY,
        F.col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.isnotnull("leader").alias("is_linked"),
        (leader == corpus_order()).alias("is_first"),
    )
