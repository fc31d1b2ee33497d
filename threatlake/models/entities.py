"""Named entity recognition of malware, actors and products in reports, without a complete list of names.

Seed names get their kind from the analysts' list or from a cue such as a version number. Context patterns around
the seeds are then learned from the corpus, and other names that occur in those patterns are assigned the same kind.
Learning runs on distinct names and patterns, so its cost does not grow with the number of mentions. Finally, all
names are matched case-insensitively against the full text, including headlines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.models import mentions
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table
from threatlake.store import Store
from threatlake.vocabulary import KEYWORDS, SEVERITIES, SUBDOMAIN_TAG, VERDICTS

UNKNOWN = "unknown"
MIN_CERTAIN_NAMES = 2
# For a pattern to predict a kind, the minimum share of all its names, and of its seed names, that have that kind.
MIN_CONFIDENCE = 0.25
MIN_AGREEMENT = 0.9
# A pattern with fewer names has too little support to override the shorter pattern it contains.
MIN_NAMES_TO_OVERRIDE = 5

_NON_ENTITY_TAGS = (*KEYWORDS, *SEVERITIES, *VERDICTS, SUBDOMAIN_TAG)

# Strong cues that determine the kind of any name: group naming conventions, a version or CVE, and malware nouns.
_KIND_BY_CUE = rf"""
    CASE WHEN tag RLIKE r' ({mentions.GROUP_NOUNS_PATTERN})$|^(apt|fin|ta|unc)-?\d+$' THEN 'actor'
         WHEN trail RLIKE r'^\( cve -|^(before |through |version |v)?\d+\.\d+(\.\d+)?( |$)' THEN 'product'
         WHEN (known OR lead != '')
              AND trail RLIKE r'^(malware|ransomware|trojan|botnet|backdoor|loader|stealer|wiper|worm|rootkit)( |$)'
              THEN 'malware' END
"""
# Weak cues that can also precede people and places, so they only apply to names in the dictionary.
_KIND_BY_HINT = r"""
    CASE WHEN lead RLIKE r'\b((attributed|linked|tied) to|(operated|run|claimed) by|members of)( the)?$' THEN 'actor'
         WHEN lead RLIKE r'\b(dropped( by)?|drops|infected with|(variants?|samples?) of|samples resemble)$'
              THEN 'malware' END
"""


def is_held_out(name: Column | str = "name") -> Column:
    """Return whether a normalized name is in the 25% of the list that is held out for evaluation."""
    return F.sha2(name, 256) < "4"


def normalize_listed_names(listed_df: DataFrame) -> DataFrame:
    """Normalize and deduplicate the analysts' list to `(name, kind)`, keeping the kind of each name's first entry."""
    grouped = listed_df.groupBy(mentions.normalize_text("name").alias("name"))
    return grouped.agg(F.min_by("kind", "entity_id").alias("kind")).where("name != ''")


def propose_tags(
    store: Store, bodies_df: DataFrame, known_df: DataFrame, held_out_df: DataFrame
) -> DataFrame:
    """Return `(observation_id, name, kind, known, proposed)` for each entity in an observation or its article.

    Entities are the `(name, kind)` rows of `known_df`, plus any other name whose kind can be inferred from the text.
    Existing tags serve as candidate names unless they are in `held_out_df`. `proposed` is true if the observation
    does not have that tag yet.
    """
    tags_df = store.tags.select(mentions.normalize_text("name").alias("name")).join(
        held_out_df, "name", "left_anti"
    )
    sentences_df = as_table(mentions.split_sentences(store.observations, bodies_df))
    dictionary_df = as_table(dictionary(tags_df, known_df))
    mentions_df = mentions.find_capitalized_names(sentences_df).unionByName(
        mentions.find_listed_names(sentences_df, dictionary_df)
    )
    typed_df = (
        recognize_entities(mentions_df, dictionary_df)
        .where(F.col("kind") != UNKNOWN)
        .selectExpr("tag AS name", "kind", "false AS known")
    )
    entities_df = as_table(
        typed_df.join(known_df, "name", "left_anti").union(
            known_df.selectExpr("name", "kind", "true")
        )
    )
    links_df = (
        store.named_links()
        .select("observation_id", mentions.normalize_text("tag").alias("name"))
        .distinct()
    )
    return (
        mentions.occurrences(
            mentions.build_full_texts(store.observations, bodies_df), entities_df
        )
        .join(entities_df, "name")
        .join(
            links_df.withColumn("linked", F.lit(True)),
            ["observation_id", "name"],
            "left",
        )
        .selectExpr(
            "observation_id", "name", "kind", "known", "linked IS NULL AS proposed"
        )
    )


def quality(
    proposals_df: DataFrame, texts_df: DataFrame, held_out_df: DataFrame
) -> DataFrame:
    """Compute counts, precision and recall per kind, comparing discovered (observation, name) pairs to held-out ones.

    The list is incomplete, so some discovered names that count against `precision` are actually correct.
    """
    join_keys = ["observation_id", "name", "kind"]
    ground_truth_df = (
        mentions.occurrences(texts_df, held_out_df)
        .join(held_out_df, "name")
        .withColumn("withheld", F.lit(True))
    )
    discovered_df = proposals_df.where("NOT known").select(
        *join_keys, F.lit(True).alias("discovered")
    )
    counts = [F.count(column).alias(column) for column in ("withheld", "discovered")]
    return (
        ground_truth_df.join(discovered_df, join_keys, "full")
        .groupBy("kind")
        .agg(*counts, F.expr("count_if(withheld AND discovered) AS both"))
        .withColumns(
            {
                "recall": F.try_divide("both", "withheld"),
                "precision": F.try_divide("both", "discovered"),
            }
        )
    )


def dictionary(tags_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Return `(tag, listed)`: each known name's canonical spelling and its kind in `listed_df` `(name, kind)`, if any."""
    return (
        listed_df.select("name", "kind")
        .union(tags_df.selectExpr("name", "NULL"))
        .groupBy(mentions.spelling(mentions.tokens("name")).alias("tag"))
        .agg(F.mode("kind", deterministic=True).alias("listed"))
        .where(F.col("tag").rlike(r"\p{L}") & ~F.col("tag").isin(*_NON_ENTITY_TAGS))
    )


def recognize_entities(mentions_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return `(tag, kind, confidence, known)` for the mentioned names that are recognized as entities.

    A dictionary name whose kind cannot be inferred gets the kind `UNKNOWN` and confidence 0.
    """
    contexts_df = as_table(
        mentions_df.where(~F.col("tag").isin(*_NON_ENTITY_TAGS))
        .select("tag", "lead", "trail")
        .distinct()
        .join(dictionary_df.withColumn("known", F.lit(True)), "tag", "left")
        .fillna(False, ["known"])
    )
    cue_kind, hint_kind = (
        F.mode(F.expr(rule), deterministic=True)
        for rule in (_KIND_BY_CUE, _KIND_BY_HINT)
    )
    seed_kind = F.coalesce("listed", cue_kind, F.when(F.col("known"), hint_kind))
    candidates_df = as_table(
        contexts_df.groupBy("tag", "known", "listed").agg(seed_kind.alias("certain"))
    )
    return (
        candidates_df.join(
            _infer_kinds_from_context(
                contexts_df.join(candidates_df.select("tag", "certain"), "tag")
            ),
            "tag",
            "left",
        )
        .selectExpr(
            "tag",
            f"coalesce(certain, best.kind, if(known, '{UNKNOWN}', NULL)) AS kind",
            "nvl2(certain, 1D, ifnull(best.confidence, 0D)) AS confidence",
            "known",
        )
        .where("kind IS NOT NULL")
    )


def _infer_kinds_from_context(contexts_df: DataFrame) -> DataFrame:
    """Return `(tag, best)` for each non-seed name, with the kind and confidence of its most predictive pattern.

    Each side of a mention yields two patterns: the full context and its two nearest tokens. The longer one takes
    precedence if it has enough support: "intrusion is attributed to" precedes actors, but "quote is attributed to"
    does not.
    """
    sides_sql = """inline(array(
        struct(lead || ' _' AS side, substring_index(lead, ' ', -2) || ' _' AS near),
        struct('_ ' || trail AS side, '_ ' || substring_index(trail, ' ', 2) AS near)
    ))"""
    tag_patterns_df = as_table(
        contexts_df.selectExpr("tag", "certain", sides_sql)
        .selectExpr("tag", "certain", "side", "explode(array(side, near)) AS phrase")
        .where(F.col("phrase").rlike(r"\p{L}"))
        .distinct()
    )
    is_predictive = f"top.count >= greatest({MIN_CERTAIN_NAMES}, {MIN_CONFIDENCE} * (names + 1), {MIN_AGREEMENT} * certain_names)"
    pattern_stats_df = (
        tag_patterns_df.groupBy("phrase", "certain")
        .agg(F.count_distinct("tag").alias("count"), F.count("*").alias("rows"))
        .groupBy("phrase")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("count").alias("names"),
            F.expr("sum(count) FILTER (WHERE certain IS NOT NULL) AS certain_names"),
            F.expr(
                "max(struct(count, certain)) FILTER (WHERE certain IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "*",
            f"if({is_predictive}, (top.count / (names + 1) AS confidence, top.certain AS kind), NULL) AS tells",
        )
    )
    priority_sql = (
        f"if(names >= {MIN_NAMES_TO_OVERRIDE}, length(phrase), -length(phrase))"
    )
    return (
        salted_join(
            tag_patterns_df.where("certain IS NULL"),
            pattern_stats_df,
            "phrase",
            size="rows",
        )
        .groupBy("tag", "side")
        .agg(F.expr(f"max_by(tells, {priority_sql}) AS tells"))
        .groupBy("tag")
        .agg(F.max("tells").alias("best"))
    )
