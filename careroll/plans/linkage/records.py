"""Deduplicates all snapshots to one record per id and scores candidate pairs for site matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroll.functions.contacts import npi10, phone10, zip5
from careroll.functions.signatures import trigram_similarity
from careroll.functions.text import matches_fully, name_key, plain_words, strip
from careroll.operators.facilities import standardize
from careroll.operators.matching import MatchModel, fit_match_model
from careroll.operators.similarity import PAIRING_LANE_ROWS, find_similar_texts
from careroll.operators.skew import HotKeys, repartition_for_aggregation, reduce_by_key
from careroll.sources.scratch import materialize, materialize_and_count

ID_DIGITS = 9
CANDIDATE_SIMILARITY = 0.55

# Matches the first number in an address that does not follow a unit designator such as SUITE.
HOUSE_NUMBER_PATTERN = r"(?<!\b(?:APT|BLDG|FLOOR|ROOM|STE|SUITE|UNIT) )\b([0-9]+)"

RECORD_COLUMNS = (
    "facility_id",
    "facility_name",
    "facility_type",
    "license_status",
    "address",
    "city",
    "zip_code",
    "county",
    "phone",
    "npi",
    "latitude",
    "longitude",
)

# A text field's comparison level is the number of thresholds met; other fields use exact match.
SIMILARITY_THRESHOLDS = (0.3, 0.5, 0.8)
TEXT_FIELDS = ("name", "street")
EXACT_FIELDS = ("house", "spot", "phone", "npi", "kind")
LEVEL_COUNTS = [len(SIMILARITY_THRESHOLDS) + 1] * len(TEXT_FIELDS) + [2] * len(
    EXACT_FIELDS
)

# Each rule is (exact-match fields, fuzzy-match fields). Pairs that satisfy both are candidates.
BLOCKING_RULES = (
    (("locality", "house"), ("name", "street")),
    (("locality", "house"), ("name",)),
    (("name", "house"), ("street",)),
    (("phone", "house"), ("street",)),
    (("spot",), ("name",)),
    (("npi",), ("name",)),
    (("locality", "house", "kind"), ()),
    (("locality", "street", "kind"), ()),
    (("name", "street"), ()),
    (("phone", "street"), ()),
    (("spot", "house"), ()),
    (("spot", "phone"), ()),
    (("spot", "npi"), ()),
)

# These rules also match branches of a chain, so at least one record must lack a house number.
NO_HOUSE_NUMBER_BLOCKING_RULES = (
    (("locality",), ("name", "street")),
    (("locality",), ("name",)),
)


def canonical_id(facility_id: Column) -> Column:
    """Trim and uppercase the id and restore leading zeros; return null if blank or all zeros."""
    trimmed = F.upper(strip(facility_id))
    is_short_numeric = matches_fully(trimmed, f"[0-9]{{1,{ID_DIGITS}}}")
    padded = F.when(is_short_numeric, F.lpad(trimmed, ID_DIGITS, "0")).otherwise(
        trimmed
    )
    return F.when(trimmed.rlike("[^0]"), padded)


def _normalize_match_fields(row: Column) -> Column:
    def null_if_empty(text: Column) -> Column:
        return F.nullif(text, F.lit(""))

    coordinates = [F.round(row[axis], 4) for axis in ("latitude", "longitude")]
    has_coordinates = F.abs(coordinates[0] * coordinates[1]).between(1e-8, 180 * 180)
    return F.struct(
        null_if_empty(plain_words(row["facility_name"])).alias("name"),
        F.nullif(null_if_empty(plain_words(row["address"])), F.lit("NULL")).alias(
            "street"
        ),
        null_if_empty(
            F.regexp_extract(plain_words(row["address"]), HOUSE_NUMBER_PATTERN, 1)
        ).alias("house"),
        F.when(has_coordinates, F.concat_ws(" ", *coordinates)).alias("spot"),
        F.coalesce(zip5(row["zip_code"]), null_if_empty(name_key(row["city"]))).alias(
            "locality"
        ),
        phone10(row["phone"]).alias("phone"),
        npi10(row["npi"]).alias("npi"),
        F.upper(row["facility_type"]).alias("kind"),
    )


def with_record_key(registry: DataFrame) -> DataFrame:
    """Standardize rows and add ``record_key``: the id, or else a hash of name, address and ZIP."""
    content_hash = F.md5(
        F.upper(F.to_json(F.struct("facility_name", "address", "zip_code")))
    )
    key = F.coalesce(
        canonical_id(F.col("facility_id")), F.concat(F.lit("~"), content_hash)
    )
    return standardize(registry).withColumn("record_key", key)


def deduplicate_records(registry: DataFrame) -> DataFrame:
    """Deduplicate by ``record_key``, keeping the latest, most complete row as ``best``.

    ``fields`` is that row normalized for matching; ``first_seen`` and ``row_count`` cover all rows.
    """
    non_null_count = sum(
        F.col(name).isNotNull().cast("int") for name in RECORD_COLUMNS
    ).alias("filled")
    reverse_row_order = F.bitwise_not("src_row").alias("earliness")
    keyed_df = with_record_key(registry).select(
        "record_key",
        F.struct(
            "snapshot_date", non_null_count, reverse_row_order, *RECORD_COLUMNS
        ).alias("best"),
        F.col("snapshot_date").alias("first_seen"),
        F.lit(1).cast("long").alias("row_count"),
    )

    def merge_duplicates(df: DataFrame) -> DataFrame:
        aggregations = F.max("best"), F.min("first_seen"), F.sum("row_count")
        return df.groupBy("record_key").agg(*aggregations).toDF(*keyed_df.columns)

    records = reduce_by_key(
        keyed_df, ["record_key"], merge_duplicates, at_most=registry.count()
    )
    return records.withColumn("fields", _normalize_match_fields(F.col("best")))


def _pair_exact_matches(df: DataFrame, keys: list[str], record_count: int) -> DataFrame:
    """Pair each ``label`` with the smallest for its keys, so n rows give n - 1 non-self pairs."""
    representatives = df.groupBy(*keys).agg(
        F.min("label").alias("a"), F.count("*").alias("size")
    )
    hot_keys = HotKeys.of(df, keys, at_most=record_count)
    return hot_keys.join(df, representatives.filter(F.col("size") > 1), keys).select(
        "a", "label"
    )


def _pair_similar_records(blocked_df: DataFrame, record_count: int) -> DataFrame:
    """Pair each probe row (``seeks``) with all rows in its block with equal or similar text."""
    similar_pairs = find_similar_texts(
        blocked_df, CANDIDATE_SIMILARITY, seeks=F.col("seeks")
    )
    fuzzy_pairs = similar_pairs.filter("text_a != text_b")
    symmetric_keys = [
        F.struct(
            F.xxhash64("block", f"text_{source}").alias("key"),
            F.xxhash64("block", f"text_{target}").alias("alike_key"),
        )
        for source, target in ("ab", "ba")
    ]
    keyed_df = blocked_df.select(
        F.xxhash64("block", "text").alias("key"), "label", "seeks"
    )
    hot_keys = HotKeys.of(keyed_df, ["key"], PAIRING_LANE_ROWS, at_most=record_count)
    exact_probes = keyed_df.filter("seeks").select(
        "key", F.col("label").alias("seeker")
    )
    fuzzy_probes = hot_keys.join(
        exact_probes, fuzzy_pairs.select(F.inline(F.array(*symmetric_keys))), ["key"]
    )
    probes = exact_probes.union(fuzzy_probes.select("alike_key", "seeker"))
    return hot_keys.join(keyed_df, probes, ["key"], strategy="merge").select(
        F.least("seeker", "label").alias("a"),
        F.greatest("seeker", "label").alias("label"),
    )


def _prune_blocks(blocked_df: DataFrame, record_count: int) -> DataFrame:
    """Drop blocks that have only one row or no probe row (``seeks``).

    Skewed blocks are salted and kept unpruned, so that none is shuffled to a single task.
    """
    hot_keys = HotKeys.of(blocked_df, ["block"], at_most=record_count)
    salt = F.when(F.col("lanes") > 1, F.pmod(F.xxhash64("label"), "lanes"))
    salted_df = hot_keys.with_lanes(blocked_df, ["block"], "lanes").withColumn(
        "lane", salt
    )
    # Spark drops a constant key from the window but not the repartition, causing a second shuffle.
    partition_keys = ["block", "lane"] if hot_keys.lanes else ["block"]
    window = Window.partitionBy(*partition_keys)
    has_pairs = (F.count("*").over(window) > 1) & F.bool_or("seeks").over(window)
    return (
        repartition_for_aggregation(
            salted_df,
            partition_keys,
            record_count * len(BLOCKING_RULES + NO_HOUSE_NUMBER_BLOCKING_RULES),
        )
        .withColumn("is_kept", F.col("lane").isNotNull() | has_pairs)
        .filter("is_kept")
        .select(blocked_df.columns)
    )


def _find_candidate_pairs(
    records: DataFrame, exact_duplicates: DataFrame, record_count: int
) -> DataFrame:
    """Generate candidate pairs with a single similarity search over the blocks of all rules.

    A record represents only its ``exact_duplicates``, which match it on every field, so a pair
    never depends on the other records in its block or their ids. Records with different house
    numbers are paired only by coordinates or NPI, which keeps the branches of a chain separate.
    """

    def build_match_text(fuzzy_fields: tuple[str, ...]) -> Column:
        return (
            F.nullif(F.concat_ws(" ", *fuzzy_fields), F.lit(""))
            if fuzzy_fields
            else F.lit("")
        )

    def build_block_entry(
        rule_index: int, exact_fields: tuple[str, ...], fuzzy_fields: tuple[str, ...]
    ) -> Column:
        blocking_key = F.when(
            F.concat(*exact_fields).isNotNull(),
            F.xxhash64(F.lit(rule_index), *exact_fields),
        )
        is_probe = (
            F.lit(True) if rule_index < len(BLOCKING_RULES) else F.col("house").isNull()
        )
        return F.struct(
            blocking_key.alias("block"),
            build_match_text(fuzzy_fields).alias("text"),
            is_probe.alias("seeks"),
        )

    block_entries = F.array(
        *[
            build_block_entry(rule_index, *rule)
            for rule_index, rule in enumerate(
                BLOCKING_RULES + NO_HOUSE_NUMBER_BLOCKING_RULES
            )
        ]
    )
    fields_df = records.select(F.col("record_key").alias("label"), "fields.*")
    deduplicated_df = fields_df.join(exact_duplicates, "label", "anti")
    blocked_df = (
        deduplicated_df.select("label", F.posexplode(block_entries))
        .select("label", "pos", "col.*")
        .dropna()
    )
    # Most blocks contain a single record, so prune first and join the text back afterwards.
    pruned_df = _prune_blocks(blocked_df.drop("text"), record_count)
    texts = F.array(
        *[
            build_match_text(fuzzy_fields)
            for _, fuzzy_fields in BLOCKING_RULES + NO_HOUSE_NUMBER_BLOCKING_RULES
        ]
    )
    text = texts[F.col("pos")].alias("text")
    candidate_records = materialize(
        pruned_df.join(fields_df, "label").select("label", "block", text, "seeks")
    )
    return _pair_similar_records(candidate_records, record_count)


def _compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add each pair's comparison vector (``pattern``) and both house numbers."""
    pairs, pair_count = materialize_and_count(pairs)
    hot_keys = HotKeys.of(pairs, ["a"], at_most=pair_count)
    for side in "ab":
        fields_df = records.select("record_key", "fields").toDF(side, f"of_{side}")
        pairs = hot_keys.join(pairs, fields_df, [side])
    left, right = F.col("of_a"), F.col("of_b")
    similarities = {
        name: trigram_similarity(left[name], right[name]) for name in TEXT_FIELDS
    }

    def get_comparison_level(name: str) -> Column:
        return sum(
            (F.col(name) >= threshold).cast("int")
            for threshold in SIMILARITY_THRESHOLDS
        )

    exact_levels = [(left[name] == right[name]).cast("int") for name in EXACT_FIELDS]
    pattern = F.array(*map(get_comparison_level, TEXT_FIELDS), *exact_levels).alias(
        "pattern"
    )
    house_numbers = left["house"].alias("house_a"), right["house"].alias("house_b")
    return pairs.withColumns(similarities).select(
        "a", "b", "is_candidate", pattern, *house_numbers
    )


def score_candidates(
    records: DataFrame, record_count: int
) -> tuple[DataFrame, MatchModel]:
    """Return candidates (``a``, ``b``) with ``match_score`` and house numbers, plus the model."""
    label = F.col("record_key").alias("label")
    fields_hash = F.md5(F.to_json("fields"))
    identifying_field = F.coalesce("fields.name", "fields.street", "fields.spot")
    matchable_df = records.filter(identifying_field.isNotNull())
    exact_pairs = _pair_exact_matches(
        matchable_df.select(label, fields_hash.alias("key")), ["key"], record_count
    )
    exact_duplicates = materialize(exact_pairs.filter(F.col("a") != F.col("label")))
    # Hash n records into n buckets to sample random pairs for estimating chance agreement.
    random_bucket = F.pmod(F.xxhash64("record_key"), F.lit(max(record_count, 1))).alias(
        "key"
    )
    random_pairs = _pair_exact_matches(
        records.select(label, random_bucket), ["key"], record_count
    )
    pairs = (
        _find_candidate_pairs(matchable_df, exact_duplicates, record_count)
        .union(exact_duplicates)
        .withColumn("is_candidate", F.lit(True))
        .union(random_pairs.withColumn("is_candidate", F.lit(False)))
        .withColumnRenamed("label", "b")
        .filter(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .agg(F.bool_or("is_candidate").alias("is_candidate"))
    )
    comparisons = materialize(_compare_pairs(pairs, records))
    model = fit_match_model(comparisons, LEVEL_COUNTS, record_count)
    score = model.probability(F.col("pattern")).alias("match_score")
    return (
        comparisons.filter("is_candidate").select(
            "a", "b", score, "house_a", "house_b"
        ),
        model,
    )


def accept_matches(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose ``match_score`` is at least ``threshold``.

    A record without a house number may match several branches of a chain. It is treated as having
    its best match's house number, so that it does not merge those branches into one site.
    """
    missing_house_a = F.isnull("house_a")
    missing_house_b = F.isnull("house_b")
    matches = candidates.filter(F.col("match_score") >= threshold)
    house_number = F.coalesce("house_a", "house_b")
    window = Window.partitionBy(
        F.when(missing_house_a, F.col("a")).otherwise(F.col("b"))
    )
    best_match = F.max(F.struct("match_score", house_number.alias("house"))).over(
        window
    )
    one_missing_df = matches.filter(missing_house_a != missing_house_b).withColumn(
        "is_best", best_match["house"] == house_number
    )
    accepted_df = matches.filter(missing_house_a == missing_house_b).union(
        one_missing_df.filter("is_best").drop("is_best")
    )
    return accepted_df.select("a", "b", "match_score")
