"""Corpus-wide removal of duplicate and near-duplicate lines, implemented with built-in Spark functions.

1. Normalise each line to lower-case words and collapse exact duplicates before any comparison.
2. Compute a 120-bit SimHash per line, in six blocks. The projection is sparse: each distinct word votes in a single
   block selected by its hash, so replacing a word changes at most two blocks.
3. Join lines on every pair of blocks. By the pigeonhole principle, lines share a bucket if they differ in two words or
   in at most four bits; lines with more edits share one if two blocks happen to be unchanged.
4. A block pair with few words would make unrelated lines collide. Lines with such a pair use every four of their six
   leading words (long words first) as join keys instead. Lines that differ in two words and share four have one of
   these keys in common.
5. Lines that differ in two words and share fewer than four have at most five words each. Also join all such lines,
   including unspaced lines of any length, on substrings, which finds every similar pair among them.
6. Add an edge for each candidate pair whose edit similarity meets the threshold.
7. Keep the first occurrence in each connected component.

To avoid all-pairs comparison, the lines in a bucket are first compared with a single pivot, then with a growing number
of hub lines, and only across groups that have not merged yet. The resulting groups match the all-pairs result exactly.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import evaluate_once, document_key, normalised_words
from touchline.llm.components import connected_components
from touchline.llm.edit_distance import filter_similar_pairs
from touchline.llm.piece_join import find_candidate_pairs, find_pivot_pairs
from touchline.llm.screening import batch_lines_by_key, prefilter_pairs, short_text
from touchline.llm.staging import broadcast_if_small, stage

# Votes for all six blocks are summed at once, using 10-bit counters (lanes) packed into a long.
_BLOCKS = 6
_LANE_BITS = 10
_LANE = (1 << _LANE_BITS) - 1
_EACH_LANE = sum(1 << _LANE_BITS * block for block in range(_BLOCKS))
_SHIFTS = [_LANE_BITS * block for block in range(_BLOCKS)]
# The SimHash is stored in two longs, each holding ten bits of every block in that block's lane.
_HALVES = ("simhash_low", "simhash_high")
# If a line has more distinct words than the lanes can count, its words are sampled by hash. An edit is then less
# likely to change a block, and verification still uses the full line.
_LANE_CAPACITY = 5000
# Words of at least this length are much rarer than shorter ones, and count double as evidence that lines are related.
_LONG_WORD_BYTES = 5
# If two lines each have at most two words that the other lacks, their first shared words are among the leading words.
_KEY_WORDS = 4
_LEADING_WORDS = _KEY_WORDS + 2
# Aggregating a row costs far more than a vote, so each row has several word slots. The first row has the leading words.
_SEATS = range(_LEADING_WORDS)

# Growth factor for the number of hubs in each pass over a bucket. Affects performance only, not the result.
_HUB_GROWTH = 1024
# A line has up to 30 buckets. A task can sort the buckets of this many lines in memory without spilling.
_LINES_PER_TASK = 50_000
# Skew detection: a bucket is hot if it holds at least _CROWD_SCOUTS sampled lines, sampling one in _LINES_PER_SCOUT.
# This affects how a bucket's size is computed, not its value.
_CROWD_SCOUTS = 8
_LINES_PER_SCOUT = 512
# Hashes rarely repeat, so Parquet dictionary encoding would only add overhead.
_HASH_TABLE = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, min_evidence: int = 6
) -> DataFrame:
    """Remove all but the first of each group of similar lines from `text`, listing their numbers in `removed_lines`.

    Lines are split on line feeds and numbered from 0. Occurrences are ordered by `doc_id` (nulls last), text hash and
    line number, so duplicates within a document are also removed. Edit similarity is 1 minus the Levenshtein distance
    divided by the longer length, on normalised lines of any length. Lines that differ in up to two words are always
    compared, however short, as are lines of up to five distinct words, however edited. A block pair is a join key if
    both blocks have a word and together at least `min_evidence`, with long words counting double. Otherwise, lines
    are joined on words or substrings.

    Lines with no letters or digits are always kept. Null and empty texts are returned unchanged, and a text with all
    its lines removed becomes empty. Rows with the same id and text count as one document and get the same result.
    Other columns pass through, but an existing `removed_lines` column is overwritten. Empty input returns no rows.
    """
    cleaned = (
        F.col("row")
        .withField("text", _remaining_text())
        .withField("removed_lines", F.col("removed"))
    )
    return (
        _with_removals(docs, similarity, min_evidence)
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, min_evidence: int = 6
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but keep only the input columns and drop documents left blank by the removals."""
    rows = _with_removals(docs, similarity, min_evidence)
    retained_text = F.filter(
        F.array(_remaining_text()),
        lambda text: (F.size("removed") == 0) | text.rlike(r"\S"),
    )
    rows = rows.select("row", F.explode(retained_text).alias("text"))
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def line_simhashes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `doc` (the document key), `line_no`, `line` and the SimHash of each line that contains words.

    `line` is a 64-bit hash of the normalised line. `voters` and `long_voters` pack each block's word and long-word
    counts into its lane. `leading` holds the hashes of up to six distinct words, the first in a global ordering.
    """
    key_cols = ["doc_id", "doc", "line_no", "line"]

    def sum_votes(vote_sql: str, name: str) -> Column:
        return F.expr(
            f"sum({' + '.join(f'({vote_sql.format(slot)})' for slot in _SEATS)}) as {name}"
        )

    counts = [
        sum_votes("lane{0}", "voters"),
        sum_votes("lane{0} & (word{0} >> 63)", "long_voters"),
    ]
    for half, bit in product(_HALVES, range(_LANE_BITS)):
        counts.append(sum_votes(f"({half}{{0}} >> {bit}) & lane{{0}}", f"{half}_{bit}"))
    leading_hashes = F.array(
        *(
            F.expr(f"max(if(start = 0 and lane{slot} > 0, hash{slot}, null))")
            for slot in _SEATS
        )
    )
    vote_totals = (
        _build_simhash_votes(docs)
        .groupBy("ballot", *key_cols)
        .agg(*counts, F.slice(leading_hashes, 1, F.max("size")).alias("leading"))
    )

    # Adding the bias sets a lane's top bit if and only if more than half of the block's words voted 1.
    top_bit = _LANE_BITS - 1
    low_bits_mask = (_LANE >> 1) * _EACH_LANE
    bias = F.expr(f"{low_bits_mask} - ((voters >> 1) & {low_bits_mask})")

    def pack_majority_bits(half: str) -> Column:
        bits = (
            f"(((({half}_{bit} + bias) >> {top_bit}) & {_EACH_LANE}) << {bit})"
            for bit in range(_LANE_BITS)
        )
        return F.expr(" | ".join(bits)).alias(half)

    simhash_cols = ["voters", "long_voters", *map(pack_majority_bits, _HALVES)]
    return vote_totals.withColumn("bias", bias).select(
        *key_cols, *simhash_cols, "leading"
    )


def _build_simhash_votes(docs: DataFrame) -> DataFrame:
    """Explode each line's `size` distinct words into rows of six slots, keyed by line (`ballot`) and offset (`start`).

    Each slot has the `lane` of its word's block (0 if the slot casts no vote) and the word's bits for each half. The
    lowest bit of `hash` flags a long word. In `word`, the sort key, that flag is the sign bit, so long words sort
    first.
    """

    def build_slot_columns(name: str, sql_template: str) -> dict[str, Column]:
        return {f"{name}{slot}": F.expr(sql_template.format(slot)) for slot in _SEATS}

    has_vote_sql = (
        f"start + {{0}} < size and (hash{{0}} >>> 32) * size < {_LANE_CAPACITY << 32}"
    )
    lane_sql = f"1L << (int((hash{{0}} >> 1) & 65535) % {_BLOCKS} * {_LANE_BITS})"
    low_cols, high_cols = (
        build_slot_columns(half, f"xxhash64(hash{{0}}, {seed})")
        for seed, half in enumerate(_HALVES)
    )
    sign_bit_sql = f"if(octet_length(word) < {_LONG_WORD_BYTES}, 0L, 1L << 63)"
    word_hashes_sql = (
        f"transform(words, word -> (xxhash64(word) & {(1 << 63) - 1}) | {sign_bit_sql})"
    )
    return (
        docs.select("doc_id", document_key().alias("doc"), "text")
        .select(
            "doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
        )
        .withColumn("words", normalised_words(F.col("raw")))
        .withColumn("words", F.expr(word_hashes_sql))
        .withColumns(
            {
                "line": F.xxhash64("words"),
                "words": F.sort_array(F.array_distinct("words")),
            }
        )
        .withColumns(
            {"ballot": F.monotonically_increasing_id(), "size": F.size("words")}
        )
        .filter("size > 0")
        .withColumn("start", F.expr(f"explode(sequence(0, size - 1, {len(_SEATS)}))"))
        .withColumns(
            build_slot_columns("word", "coalesce(get(words, start + {0}), 0L)")
        )
        .withColumns(build_slot_columns("hash", "(word{0} << 1) | (word{0} >>> 63)"))
        .withColumns(
            build_slot_columns(
                "lane", f"if({has_vote_sql}, coalesce({lane_sql}, 0L), 0L)"
            )
            | low_cols
            | high_cols
        )
    )


def with_block_buckets(lines: DataFrame, min_evidence: int) -> DataFrame:
    """Replace the SimHash columns with one `bucket` row per block pair that has enough words.

    Lines with any block pair that falls short also get a bucket for each combination of four leading words.
    """
    a, b = map(_block_evidence_sql, "ab")
    block_pairs_sql = ", ".join(
        f"struct({first}, {second})" for first, second in combinations(_SHIFTS, 2)
    )
    block_buckets = (
        lines.selectExpr("*", f"inline(array({block_pairs_sql})) as (a, b)")
        .filter(f"{a} > 0 and {b} > 0 and {a} + {b} >= {min_evidence}")
        .withColumn("mask", F.expr(f"({_LANE}L << a) | ({_LANE}L << b)"))
        .withColumn(
            "bucket", F.expr("xxhash64(mask, simhash_low & mask, simhash_high & mask)")
        )
        .drop("a", "b", "mask")
    )
    word_keys = [
        F.when(
            F.size("leading") > indices[-1],
            F.xxhash64(*(F.get("leading", index) for index in indices)),
        )
        for indices in combinations(range(_LEADING_WORDS), _KEY_WORDS)
    ]
    needs_word_keys = F.when(
        F.array_size("leading") >= _KEY_WORDS, _lacks_evidence(min_evidence)
    )
    word_buckets = lines.filter(needs_word_keys).withColumn(
        "bucket", F.explode(F.array(*word_keys))
    )
    return block_buckets.union(word_buckets.dropna(subset="bucket")).drop(
        "voters", "long_voters", *_HALVES, "leading"
    )


def _block_evidence_sql(shift: int | str) -> str:
    """Return SQL for the word count of the block at bit offset `shift`, counting long words twice."""
    return f"((voters >> {shift}) & {_LANE}) + ((long_voters >> {shift}) & {_LANE})"


def _lacks_evidence(min_evidence: int) -> Column:
    """Check whether any block pair has too few words. Always true for a line with fewer words than blocks."""
    evidence = [F.expr(_block_evidence_sql(shift)) for shift in _SHIFTS]
    return (F.least(*evidence) == 0) | (
        F.least(*(a + b for a, b in combinations(evidence, 2))) < min_evidence
    )


def _with_removals(docs: DataFrame, similarity: float, min_evidence: int) -> DataFrame:
    """Return each input row as a `row` struct, with the sorted line numbers to remove in `removed`."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    fallback_words = F.when(_lacks_evidence(min_evidence), F.col("leading"))
    occurrences = stage(
        line_simhashes(docs).withColumn("leading", fallback_words),
        "occurrences",
        settings=_HASH_TABLE,
    )
    lines = _aggregate_distinct_lines(occurrences)
    groups = _cluster_lines(docs, lines, similarity, min_evidence)
    canonical = (
        lines.filter("copies > 1")
        .select("line", "first")
        .union(groups.select("node.line", "component"))
    )
    canonical = canonical.selectExpr(
        "line", "first.doc as first_doc", "first.line_no as first_no"
    )
    duplicates = occurrences.join(broadcast_if_small(canonical), "line").filter(
        "doc != first_doc or line_no != first_no"
    )
    removals = stage(
        duplicates.groupBy("doc").agg(
            F.sort_array(F.collect_set("line_no")).alias("removed")
        ),
        "removals",
    )
    rows = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(removals, "shuffle_hash"), "doc", "left")
    return rows.select(
        "row", F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )


def _remaining_text() -> Column:
    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.concat_ws(
            "\n", F.transform(line_numbers, lambda line_no: lines[line_no])
        )

    return F.when(
        F.size("removed") > 0, evaluate_once(F.split("row.text", "\n"), rebuild_text)
    ).otherwise(F.col("row.text"))


def _aggregate_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Stage one row per `line` with its SimHash, number of `copies` and `first` occurrence as a sortable struct."""
    first = F.expr(
        "min(struct(doc_id is null as unnamed, nvl(doc_id, 0) as doc_id, doc, line_no, line)) as first"
    )
    simhash_cols = [
        F.first(name).alias(name)
        for name in ("voters", "long_voters", *_HALVES, "leading")
    ]
    lines = occurrences.groupBy("line").agg(
        F.count("*").alias("copies"), first, *simhash_cols
    )
    return stage(
        lines,
        "lines",
        settings=_HASH_TABLE | {"spark.sql.files.maxRecordsPerFile": _LINES_PER_TASK},
    )


def _cluster_lines(
    docs: DataFrame, lines: DataFrame, similarity: float, min_evidence: int
) -> DataFrame:
    """Cluster similar lines, mapping the `first` of each non-canonical line (`node`) to its group's (`component`)."""
    members = _get_bucket_members(lines, min_evidence)
    short_lines = lines.filter(F.array_size("leading") < _LEADING_WORDS).select("line")
    candidates = stage(
        members.select("line").union(short_lines).distinct(),
        "compared",
        settings=_HASH_TABLE,
    )
    texts = _load_normalised_texts(
        docs, lines.join(broadcast_if_small(candidates, "shuffle_hash"), "line", "semi")
    )
    short_lines = stage(texts.join(short_lines, "line", "semi"), "brief")
    members = _with_pivots(members)
    pivot_pairs = members.select("line", "pivot").union(
        find_pivot_pairs(short_lines, similarity)
    )
    groups = connected_components(
        _build_similarity_edges(pivot_pairs, texts, similarity)
    )

    hub_start, hub_end = 0, _HUB_GROWTH
    while not (members := members.filter(F.col("size") > max(hub_start, 2))).isEmpty():
        grouped_texts = _remap_to_groups(texts, broadcast_if_small(groups))
        is_hub = F.pmod("line", F.col("size")).between(hub_start, hub_end - 1)
        pairs = _find_cross_group_pairs(members, grouped_texts, is_hub, similarity)
        groups = _merge_linked_groups(
            groups, _build_similarity_edges(pairs, grouped_texts, similarity)
        )
        hub_start = hub_end
        hub_end = hub_end * _HUB_GROWTH

    short_lines = stage(
        _remap_to_groups(short_lines, groups.hint("merge")), "regrouped"
    )
    pairs = find_candidate_pairs(
        short_lines.withColumn("first", F.col("first.line")), similarity
    )
    return _merge_linked_groups(
        groups, _build_similarity_edges(pairs, short_lines, similarity)
    )


def _merge_linked_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups whose first occurrences are connected by `edges`."""
    if edges.isEmpty():
        return groups
    merged = connected_components(edges)
    remapped = _remap_to_groups(groups.toDF("own", "first"), broadcast_if_small(merged))
    return stage(merged.union(remapped.select("own", "first")), "groups")


def _get_bucket_members(lines: DataFrame, min_evidence: int) -> DataFrame:
    """Stage `line` and `copies` for the members of each `bucket` with multiple lines, along with the bucket `size`."""
    tasks = max(
        lines.count() // _LINES_PER_TASK + 1,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    shared_buckets = broadcast_if_small(
        _find_shared_buckets(lines, min_evidence, tasks), "shuffle_hash"
    )
    memberships = with_block_buckets(lines, min_evidence).select(
        "bucket", "line", "copies"
    )
    return stage(
        memberships.join(shared_buckets, "bucket"),
        "members",
        tasks=tasks,
        settings=_HASH_TABLE,
    )


def _find_shared_buckets(lines: DataFrame, min_evidence: int, tasks: int) -> DataFrame:
    """Stage the exact `size` of each `bucket` with multiple lines.

    Each line has many buckets, and nearly all are singletons. Bucket keys are therefore shuffled as arrays, one per
    mapper and reducer, and sorted so duplicates are adjacent. Hot buckets would inflate these arrays, so they are
    shuffled as counts instead.
    """
    sample_counts = (
        with_block_buckets(
            lines.filter(F.col("line") % _LINES_PER_SCOUT == 0), min_evidence
        )
        .groupBy("bucket")
        .count()
    )
    hot_buckets = stage(
        sample_counts.filter(F.col("count") >= _CROWD_SCOUTS).selectExpr(
            "bucket as crowd"
        ),
        "crowds",
    )
    buckets = with_block_buckets(lines, min_evidence).select("bucket")
    buckets = buckets.join(
        broadcast_if_small(hot_buckets, "shuffle_hash"),
        F.col("bucket") == F.col("crowd"),
        "left",
    )
    bucket_lists = buckets.groupBy(F.pmod("bucket", F.lit(tasks)), "crowd").agg(
        F.count("*").alias("lines"),
        F.expr("sort_array(collect_list(if(crowd is null, bucket, null))) as listed"),
    )
    duplicate_keys = F.filter(
        "listed", lambda bucket, index: bucket == F.get("listed", index - 1)
    )
    shared_keys = F.when(F.isnull("crowd"), duplicate_keys).otherwise(F.array("crowd"))
    duplicate_counts = bucket_lists.select(
        F.explode(shared_keys).alias("bucket"),
        F.expr("nvl2(crowd, lines - 1, 1) as further"),
    )
    # The arrays are built on the heap, so neither side of the shuffle should coalesce many partitions into one task.
    settings = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": tasks
        + _LINES_PER_TASK,
    }
    sizes = duplicate_counts.groupBy("bucket").agg((F.sum("further") + 1).alias("size"))
    return stage(sizes, "buckets", tasks=tasks, settings=_HASH_TABLE | settings)


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's most frequent line as its `pivot` and stage the result.

    The pivots' own rows are dropped, since a pivot is compared with every member and needs no further comparisons.
    """
    pivot = F.expr("max_by(line, shiftleft(copies, 16) + (line & 65535)) as pivot")
    pivots = stage(members.groupBy("bucket").agg(pivot), "pivots", settings=_HASH_TABLE)
    non_pivots = (
        members.join(broadcast_if_small(pivots), "bucket")
        .filter("line != pivot")
        .drop("copies")
    )
    return stage(non_pivots, "members", settings=_HASH_TABLE)


def _load_normalised_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Stage each member's `line`, `first` and normalised `text`, re-reading the text from its first occurrence."""
    lines_by_doc = stage(
        members.groupBy("first.doc").agg(F.collect_set("first").alias("firsts")),
        "wanted",
    )
    joined = docs.select(document_key().alias("doc"), "text").join(
        broadcast_if_small(lines_by_doc, "shuffle_hash"), "doc"
    )
    joined = joined.withColumn("lines", F.split("text", "\n")).select(
        "lines", F.explode_outer("firsts").alias("first")
    )
    text = F.concat_ws(" ", normalised_words(F.col("lines")[F.col("first.line_no")]))
    return stage(
        joined.select("first.line", "first", text.alias("text")).distinct(),
        "normalised",
    )


def _remap_to_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each row's `first` with the first occurrence of its group."""
    joined = rows.join(groups.toDF("first", "component"), "first", "left")
    return joined.withColumn("first", F.coalesce("component", "first")).select(
        *rows.columns
    )


def _find_cross_group_pairs(
    members: DataFrame, texts: DataFrame, is_hub: Column, similarity: float
) -> DataFrame:
    """Pair each member with the potentially similar hubs in its bucket, skipping pairs within the same group."""
    features = texts.select(
        "line",
        F.col("first.line").alias("own"),
        F.length("text").alias("length"),
        short_text(),
    )
    members = members.join(features.hint("merge"), "line")
    hubs = batch_lines_by_key(
        members.filter(is_hub).withColumnRenamed("own", "group"), ["bucket", "group"]
    )
    return prefilter_pairs(
        members.join(hubs.hint("merge"), "bucket").filter("own != group"), similarity
    )


def _build_similarity_edges(
    pairs: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Stage an edge between the `first` values of each pair of lines that meets the similarity threshold."""
    pairs = pairs.select(
        F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")
    ).distinct()
    text_pairs = pairs.join(texts.toDF("a", "first_a", "text_a"), "a").join(
        texts.toDF("b", "first_b", "text_b"), "b"
    )
    return stage(
        filter_similar_pairs(text_pairs.drop("a", "b"), similarity).select(
            "first_a", "first_b"
        ),
        "links",
    )
