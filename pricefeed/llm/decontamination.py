"""Detect documents that contain a benchmark item, even if its numbers, names or units have been changed.

Texts are normalized into templates: case and punctuation are dropped, and numbers, units, names and personal
pronouns become typed placeholders. Document template windows are hash-joined with those of the benchmark. Matches
for one item at the same relative offset form an alignment, which is valid only if its slots are filled
consistently: a value repeated in the item must always have the same replacement, and two names must not map to the
same one. A document is contaminated if its consistent alignments cover enough of an item.

A window that is nearly all placeholders would match any numeric table, so it must match literally.

Edge cases: documents that are null, empty or have no words are clean, and such items match nothing. Items with
fewer than four tokens are ignored, as they would cause false positives on ordinary prose. Duplicate items are
reduced to the one with the lowest ID, and the lowest ID also breaks ties. Duplicate rows get the same result, and
IDs may be null or non-unique. Long texts are searched in full. Extra columns are ignored or passed through. An
empty benchmark flags nothing, and an empty corpus produces no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.frames import left_join_by_row_key, bind, row_key
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.workspace import materialize_with_metric, materialize_result

TOKEN_PATTERN = r"[\p{L}\p{M}]++|\d++(?:[.,]\d++){0,8}|[%$€£°]"
PROPER_NAME_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"

# English vocabulary for each slot type, plus common sentence openers that must not be mistaken for names.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
UNIT_SYMBOLS = "% $ € £ ° mm cm m km ft mi mg g kg lb lbs oz ml l mph percent feet foot inch inches".split()
UNIT_NOUNS = (
    "cent dollar euro pound millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile "
    "gram kilogram ounce ton liter litre gallon cup second minute hour day week month year degree"
).split()
PRONOUNS = "he she him her his hers himself herself".split()
SENTENCE_OPENERS = (
    "a an the this that it if in on at of for to and but how what which who why when where is there"
).split()

NUMBER, UNIT, NAME, PRONOUN = range(4)

MIN_ITEM_TOKENS = 4
MIN_LITERALS = 3


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window` tokens must cover at least `min_tokens` tokens or a `min_share` fraction of the
    item. An alignment is rejected if its conflicts exceed `max_conflict_share` of its slots.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    max_conflict_share: float = 0.15


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag and its best match's `item_id`, `coverage` and `changed_slots`."""
    return left_join_by_row_key(
        documents_df, _find_contamination(documents_df, benchmark_df, rule)
    ).select(
        "document.doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        "item_id",
        "coverage",
        "changed_slots",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    return (
        left_join_by_row_key(
            documents_df, _find_contamination(documents_df, benchmark_df, rule)
        )
        .filter(F.col("coverage").isNull())
        .select("document.*")
    )


def _build_template(text: Column) -> Column:
    """Return a struct of two arrays: the token hashes (`values`), and the same with slots as placeholders (`codes`)."""

    def is_in_vocab(token_hash: Column, words: list[str]) -> Column:
        return token_hash.isin([F.xxhash64(F.lit(word)) for word in words])

    def encode_token(token: Column, token_hash: Column) -> Column:
        is_name = (
            (F.xxhash64(token) != token_hash)
            & token.rlike(PROPER_NAME_PATTERN)
            & ~is_in_vocab(token_hash, SENTENCE_OPENERS)
        )
        return (
            F.when(
                F.ascii(token).between(ord("0"), ord("9"))
                | is_in_vocab(token_hash, NUMBER_WORDS),
                NUMBER,
            )
            .when(
                is_in_vocab(
                    token_hash,
                    [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)],
                ),
                UNIT,
            )
            .when(is_in_vocab(token_hash, PRONOUNS), PRONOUN)
            .when(is_name, NAME)
            .otherwise(token_hash)
        )

    def encode_tokens(tokens: Column) -> Column:
        return bind(
            F.transform(tokens, lambda token: F.xxhash64(F.lower(token))),
            lambda hashes: F.struct(
                hashes.alias("values"),
                F.zip_with(tokens, hashes, encode_token).alias("codes"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), encode_tokens)


def _with_template(df: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Add the template columns via a generator, so they are computed once however often they are referenced."""
    return (
        df.select(*passthrough_columns, "text")
        .select("*", F.inline(F.array(_build_template(F.col("text")))))
        .drop("text")
    )


def _slice_window(array_column: str, max_width: int) -> list[Column]:
    """Return `width` elements starting at index `at`, padded to `max_width` with nulls, which hashing ignores."""
    return [
        F.when(F.col("width") > offset, F.get(array_column, F.col("at") + offset))
        for offset in range(max_width)
    ]


def _window_key(max_width: int) -> Column:
    codes = _slice_window("codes", max_width)
    values = _slice_window("values", max_width)
    literal_count = sum(
        F.when(code == value, 1).otherwise(0)
        for code, value in zip(codes, values, strict=True)
    )
    return F.when(literal_count >= MIN_LITERALS, F.xxhash64(*codes)).otherwise(
        F.xxhash64(*values)
    )


def _with_window_starts(df: DataFrame) -> DataFrame:
    last_start = F.size("values") - F.col("width")
    return df.withColumn(
        "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )


def _build_item_windows(items_df: DataFrame, max_width: int) -> DataFrame:
    """Index each item window under three join keys: its template, its template with lowercased names, and literal."""
    lowercase_name_codes = F.zip_with(
        "codes",
        "values",
        lambda code, value: F.when(code == NAME, value).otherwise(code),
    )
    variants_df = items_df.select(
        "item",
        "width",
        "values",
        F.explode(F.array("codes", lowercase_name_codes, "values")).alias("codes"),
    )
    keyed_df = _with_window_starts(variants_df).select(
        _window_key(max_width).alias("key"), "item", F.col("at").alias("item_at")
    )
    return keyed_df.distinct()


def _find_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the best benchmark match for each contaminated `row`."""

    def compute_best_matches() -> DataFrame:
        deduplicated_df = benchmark_df.groupBy("text").agg(
            F.min("item_id").alias("item_id")
        )
        items_df = (
            _with_template(deduplicated_df, "item_id", F.xxhash64("text").alias("item"))
            .withColumn("length", F.size("values"))
            .filter(F.col("length") >= MIN_ITEM_TOKENS)
            .withColumn("width", F.least("length", F.lit(rule.window)))
        )
        items_df, widths = materialize_with_metric(
            items_df, F.collect_set("width"), "items"
        )

        templates_df = _with_template(documents_df, row_key())
        windows_df = _with_window_starts(
            templates_df.withColumn(
                "width", F.explode(F.lit(sorted(widths) or [rule.window]))
            )
        )
        window_values = F.slice("values", F.col("at") + 1, F.col("width"))
        keyed_df = windows_df.select(
            "row",
            "at",
            _window_key(rule.window).alias("key"),
            window_values.alias("found"),
        )
        matches_df = keyed_df.join(
            prepare_lookup_table(
                _build_item_windows(items_df, rule.window), "item-windows"
            ),
            "key",
        )
        return _select_best_matches(
            _find_consistent_alignments(matches_df, items_df, rule), items_df, rule
        )

    return prepare_lookup_table(
        materialize_result(documents_df.sparkSession, "leaks", compute_best_matches),
        "leaks",
    )


def _find_consistent_alignments(
    matches_df: DataFrame, items_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the matched item positions (`places`) and `changed` slot count per consistent (`row`, `item`, `shift`)."""
    item_tokens_df = items_df.select(
        "item", F.posexplode(F.arrays_zip("codes", "values")).alias("place", "token")
    ).select(
        "item",
        "place",
        F.col("token.codes").alias("code"),
        F.col("token.values").alias("value"),
    )
    shift = F.col("at") - F.col("item_at")
    item_position = F.col("item_at") + F.col("step")
    matched_tokens_df = matches_df.select(
        "*", F.posexplode("found").alias("step", "filling")
    )
    aligned_df = matched_tokens_df.select(
        "row", "item", shift.alias("shift"), item_position.alias("place"), "filling"
    )
    is_slot = F.col("code") != F.col("value")
    is_name = F.col("code") == NAME

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct(*columns))))

    value_conflicts = count_distinct_if(
        is_slot, "value", "filling"
    ) - count_distinct_if(is_slot, "value")
    name_collisions = count_distinct_if(
        is_name, "value", "filling"
    ) - count_distinct_if(is_name, "filling")
    alignments_df = (
        aligned_df.distinct()
        .join(prepare_lookup_table(item_tokens_df, "item-tokens"), ["item", "place"])
        .groupBy("row", "item", "shift")
        .agg(
            F.sort_array(F.collect_list("place")).alias("places"),
            F.count_if(F.col("value") != F.col("filling")).alias("changed"),
            (
                value_conflicts + name_collisions
                <= rule.max_conflict_share * F.count_if(is_slot)
            ).alias("is_consistent"),
        )
    )
    return alignments_df.filter("is_consistent")


def _select_best_matches(
    alignments_df: DataFrame, items_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    covered_count = F.size(F.array_distinct(F.flatten(F.collect_set("places"))))
    coverage_df = alignments_df.groupBy("row", "item").agg(
        covered_count.alias("covered"), F.max("changed").alias("changed_slots")
    )
    contaminated_df = (
        coverage_df.join(
            prepare_lookup_table(
                items_df.select("item", "item_id", "length"), "item-lengths"
            ),
            "item",
        )
        .withColumn("coverage", F.col("covered") / F.col("length"))
        .filter(
            (F.col("covered") >= rule.min_tokens)
            | (F.col("coverage") >= rule.min_share)
        )
    )
    best_match = F.min(
        F.struct(-F.col("coverage"), "changed_slots", "item_id", "coverage")
    )
    best_matches_df = contaminated_df.groupBy("row").agg(best_match.alias("best"))
    return best_matches_df.select(
        "row", "best.item_id", "best.coverage", "best.changed_slots"
    )
