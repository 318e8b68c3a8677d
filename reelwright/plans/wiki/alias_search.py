"""Infer from the data which unknown keys are aliases of known fields.

An alias is similar to its field in three ways: name, values and value formats. It also replaces
the field, so the two rarely co-occur in a record. For example, "Narrated by" shares values with
"Starring" but co-occurs with it, so it is not an alias.

Keys are compared by their shared tokens, and only against the small, fixed set of known fields.
The cost therefore scales with the number of cells rather than the number of key pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import FIELDS, cell_items, has_any_key
from reelwright.functions.expressions import literal_map
from reelwright.functions.patterns import replace_pattern
from reelwright.jobs import entry_point
from reelwright.operators.columns import stack_cases
from reelwright.operators.dedup import dedup_keep_last
from reelwright.operators.joins import lookup_join
from reelwright.operators.records import explode_fields
from reelwright.plans.wiki.cleaning import title_id
from reelwright.rules import LIST_COLUMNS, RULES, TEXT_COLUMNS, FilmRules
from reelwright.scratch import materialize
from reelwright.sources.tables import read_all_records

# Weight of each similarity metric in the combined score.
SIMILARITY_WEIGHTS = {"name": 0.5, "value": 0.3, "format": 0.2}


def get_known_fields(rules: FilmRules = RULES) -> dict[str, str]:
    """Map every key defined in the rules to its canonical field."""
    parsed_keys = {field.key.lower(): field.key for field in rules.free_text}
    plain_keys = [
        *TEXT_COLUMNS.values(),
        *LIST_COLUMNS.values(),
        *rules.alternate_title_keys,
    ]
    fields = {key: key for key in [*plain_keys, *parsed_keys.values()]}
    for target, aliases in rules.aliases.items():
        fields |= dict.fromkeys(
            [target, *aliases], parsed_keys.get(target.lower(), target)
        )
    return fields


def _extract_trigrams(name: Column) -> Column:
    """Extract a name's character trigrams, ignoring case and non-alphanumeric characters."""
    padded = F.concat(
        F.lit(" "), replace_pattern(F.lower(name), r"[^\p{L}\d]", ""), F.lit(" ")
    )
    return F.regexp_extract_all(padded, F.lit("(?=(...))"), 1)


def _to_format_pattern(text: Column) -> Column:
    """What is left of a text without its particulars: "$12.5 million" becomes "$9.9 a"."""
    return replace_pattern(replace_pattern(text, r"\d+", "9"), r"[\p{L}\p{M}]+", "a")


def _explode_tokens(
    df: DataFrame, tokens: dict[str, Column], keep_cols: list[str]
) -> DataFrame:
    stacked = stack_cases(
        df, "kind", {kind: {"tokens": tokens[kind]} for kind in tokens}, keep_cols
    )
    return stacked.select(*keep_cols, "kind", F.explode("tokens").alias("token"))


def _count_tokens(records: DataFrame, known_fields: dict[str, str]) -> DataFrame:
    """Count each ``token`` per ``field`` and ``kind``, adding the canonical field as ``means``.

    Kind ``cell`` counts the key itself, and kind ``beside`` counts the known fields that co-occur
    with an unknown key. Name and format tokens are derived after aggregation, so each is computed
    only once.
    """
    field_map = literal_map(known_fields)
    key = F.col("field")
    keys = F.map_keys(FIELDS)
    fields = F.array_compact(
        F.array_distinct(F.transform(keys, lambda k: field_map[k]))
    )
    cooccurring = F.when(F.exists(keys, lambda k: ~k.isin(*known_fields)), fields)
    cells = explode_fields(records.withColumn("beside", cooccurring), ["beside"])
    base_tokens = {
        "cell": F.array(F.lit("")),
        "value": cell_items(F.col("cell")),
        "beside": F.when(~key.isin(*known_fields), F.col("beside")),
    }
    counts = (
        _explode_tokens(cells, base_tokens, ["field"])
        .groupBy("field", "kind", "token")
        .count()
    )

    kind, token = F.col("kind"), F.col("token")
    all_tokens = {
        name: F.when(kind == name, F.array(token)) for name in base_tokens
    } | {
        "name": F.when(kind == "cell", _extract_trigrams(key)),
        "format": F.when(kind == "value", F.array(_to_format_pattern(token))),
    }
    grouped = _explode_tokens(counts, all_tokens, ["field", "count"]).groupBy(
        "field", "kind", "token"
    )
    return grouped.agg(F.sum("count").alias("count")).withColumn(
        "means", field_map[key]
    )


def suggest_aliases(
    records: DataFrame, min_score: float, rules: FilmRules = RULES
) -> DataFrame:
    """Return the best-matching known field for each unknown key, with its similarity scores.

    Series and pages without a title id are excluded. A director key is not required, because it
    may be the key that was renamed.
    """
    pages = records.where(title_id(rules).isNotNull() & ~has_any_key(rules.series_keys))
    counts = materialize(_count_tokens(pages, get_known_fields(rules)), "key-tokens")
    unknown = counts.where("means IS NULL").drop("means")
    totals = unknown.groupBy("field", "kind").agg(F.sum("count").alias("total"))
    unknown = lookup_join(unknown, totals, ["field", "kind"])
    known = counts.where("means IS NOT NULL").select("means", "kind", "token")
    # Add each known field as its own "beside" token so that co-occurrence counts join to it.
    known = known.union(
        known.where("kind = 'cell'").select("means", F.lit("beside"), "means")
    )

    kind, count = F.col("kind"), F.col("count")

    def sum_for_kind(token_kind: str, value: Column) -> Column:
        return F.sum(F.when(kind == token_kind, value).otherwise(0))

    similarities = {
        name: sum_for_kind(name, count / F.col("total")) for name in SIMILARITY_WEIGHTS
    }
    cooccurrence_rate = sum_for_kind("beside", count) / sum_for_kind("cell", count)
    # A spelling variant can match on name alone, since fields such as titles never share values.
    combined_similarity = F.greatest(
        sum(similarities[name] * w for name, w in SIMILARITY_WEIGHTS.items()),
        similarities["name"],
    )
    candidates = lookup_join(unknown, known.distinct(), ["kind", "token"]).groupBy(
        "field", "means"
    )
    scored = candidates.agg(
        sum_for_kind("cell", count).alias("records"),
        *(
            F.round(score, 4).alias(f"{name}_likeness")
            for name, score in similarities.items()
        ),
        F.round(cooccurrence_rate, 4).alias("together_share"),
        F.round(combined_similarity * (1 - cooccurrence_rate), 4).alias("score"),
    )
    return dedup_keep_last(
        scored.where(F.col("score") >= min_score), ["field"], ["score", "means"]
    )


@entry_point
def suggest_key_aliases(
    spark: SparkSession, data_dir: str, min_score: float = 0.6
) -> DataFrame:
    """Suggest alias rules that map new or rare keys to known fields.

    Each similarity is the fraction of the key's name trigrams, values or formats that also occur
    in the known field.
    """
    return suggest_aliases(read_all_records(spark, data_dir), min_score)
