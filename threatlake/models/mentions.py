"""Detect name mentions in report text by case-insensitive dictionary matching and by capitalization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.expressions import with_pushdown_barrier
from threatlake.functions.text import report_text
from threatlake.operators.sieve import build_bloom_filter
from threatlake.operators.skew import prepare_for_skew_join
from threatlake.scratch import as_table
from threatlake.sources.tables import spread

# Nouns that end the name of a threat actor group.
GROUP_NOUNS_PATTERN = "group|crew|gang|team|circle|collective|syndicate"
CONTEXT_TOKENS = 4

# A token is a word, host or path, including any hyphen joining it to the previous word, or a non-quote symbol.
_WORD = r"[\p{L}\p{N}]++(?:(?:[./_]|\[\.\])[\p{L}\p{N}]++)*+\+*+"
_TOKEN = rf"""(?:(?<=[\p{{L}}\p{{N}}])-)?{_WORD}|[^\p{{IsWhite_Space}}"“”„«»`*]"""
# An alphanumeric run or any other single character, with its trailing space. The first alternative is only a fast path.
_RUN = r"[a-z]+ |(?:[\p{L}\p{N}]++|[^\p{L}\p{N}]) ?"
# Any run of whitespace other than a single plain space.
_IRREGULAR_WHITESPACE = r"\p{IsWhite_Space}(?:\p{IsWhite_Space}++|(?<! ))"
_SENTENCE_END = r"(?<=[.!?])\p{IsWhite_Space}++|\n\s*\n"
_MARKUP = r"</?[A-Za-z][^<>]*+>"


def tokens(text: Column | str) -> Column:
    """Tokenize text into words and punctuation. Plain words are the common case, so they are tried first."""
    return F.regexp_extract_all(text, F.lit(f"([A-Za-z]+(?= )|{_TOKEN}) ?"), 1)


def spelling(name: Column) -> Column:
    """Join a name's tokens into a canonical lowercase string that is independent of spacing and line breaks."""
    return F.replace(F.lower(F.array_join(name, " ")), F.lit(" -"), F.lit("-"))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), _IRREGULAR_WHITESPACE, " "))


def build_full_texts(observations_df: DataFrame, bodies_df: DataFrame) -> DataFrame:
    """Return `(observation_id, text)` with one row each for an observation's title, summary and article body."""
    texts_df = spread(observations_df).select(
        "id", F.explode(F.array("title", "summary"))
    )
    return texts_df.union(_get_article_bodies(observations_df, bodies_df)).toDF(
        "observation_id", "text"
    )


def split_sentences(observations_df: DataFrame, bodies_df: DataFrame) -> DataFrame:
    """Split observation texts and article bodies into tokenized sentences: `(observation_id, sentence, tokens)`."""
    texts_df = spread(observations_df).select(
        "id", F.lit(0).alias("part"), report_text(separator="\n\n").alias("text")
    )
    sentences = F.split(F.regexp_replace("text", _MARKUP, " "), _SENTENCE_END)
    return (
        texts_df.union(
            _get_article_bodies(observations_df, bodies_df).selectExpr(
                "id", "1", "body"
            )
        )
        .select("id", "part", F.posexplode(sentences))
        .select("id", F.expr("2 * pos + part"), tokens("col"))
        .toDF("observation_id", "sentence", "tokens")
    )


def find_listed_names(sentences_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Find mentions of each `tag` in the output of `split_sentences`, excluding those nested in a longer match."""

    def first_word(text: Column) -> Column:
        return F.substring_index(F.substring_index(text, " ", 1), "-", 1)

    names_df = as_table(names_df.select("tag").distinct())
    lookup_df = names_df.select(
        "tag",
        F.size(tokens("tag")).alias("length"),
        first_word(F.col("tag")).alias("first"),
    )
    spans_df = _stretches(
        sentences_df, lookup_df, lambda token: first_word(F.lower(token)), spelling
    )
    sentence_window = Window.partitionBy("observation_id", "sentence").orderBy(
        "start", F.desc("end")
    )
    max_prev_end = F.max("end").over(
        sentence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_df = (
        _as_mentions(spans_df)
        .join(prepare_for_skew_join(names_df), "tag")
        .withColumn("covered_to", max_prev_end)
    )
    return matches_df.where("end > ifnull(covered_to, 0)").drop("covered_to")


def occurrences(texts_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return `(observation_id, name)` for each `name` that occurs in the output of `build_full_texts`.

    Names must be normalized with `normalize_text`. A match must not be adjacent to a letter or digit. Names nested
    in a longer name also match.
    """

    def join_tokens(span_tokens: Column) -> Column:
        return F.rtrim(F.array_join(span_tokens, ""))

    def token_matches(position_sql: str, pattern: str) -> Column:
        return F.get("tokens", F.expr(position_sql) - 1).rlike(pattern).eqNullSafe(True)

    has_alnum_before = token_matches("start - 1", r"\A[\p{L}\p{N}]++\z")
    has_alnum_after = token_matches(
        "start + length", r"\A[\p{L}\p{N}]"
    ) & ~token_matches("start + length - 1", " ")
    tokenized_df = texts_df.select(
        "observation_id",
        F.regexp_extract_all(normalize_text("text"), F.lit(_RUN), 0).alias("tokens"),
    )
    lookup_df = names_df.select(
        "name",
        F.regexp_count("name", F.lit(_RUN)),
        F.rtrim(F.regexp_extract("name", _RUN, 0)),
    )
    return (
        _stretches(
            tokenized_df, lookup_df.toDF("tag", "length", "first"), F.rtrim, join_tokens
        )
        .where(~has_alnum_before & ~has_alnum_after)
        .selectExpr("observation_id", "tag AS name")
        .distinct()
        .join(prepare_for_skew_join(names_df.select("name")), "name")
    )


def find_capitalized_names(sentences_df: DataFrame) -> DataFrame:
    """Find runs of capitalized words in the output of `split_sentences`.

    Title-case headlines are skipped because their capitalization carries no signal.
    """

    def classify_token(token: Column) -> Column:
        # Fast path: most tokens start with a-z and can be classified without a regex.
        return (
            F.when(
                (token >= "a")
                & (token < "{")
                & ~token.isin(GROUP_NOUNS_PATTERN.split("|")),
                "w",
            )
            .when(token.isin("The", "A", "An", "CVE"), " ")
            .when(token.rlike(r"\A\p{Lu}[\p{L}\p{N}+]++\z"), "N")
            .when(
                token.rlike(
                    rf"\A(?:-[\p{{Lu}}\p{{N}}][\p{{L}}\p{{N}}]*+|{GROUP_NOUNS_PATTERN})\z"
                ),
                "+",
            )
            .when(token.rlike(r"\A\p{Ll}"), "w")
            .otherwise(" ")
        )

    spans_df = (
        with_pushdown_barrier(
            sentences_df,
            "roles",
            F.array_join(F.transform("tokens", classify_token), ""),
        )
        .where(F.col("roles").contains("w"))
        .withColumn("roles", F.regexp_replace("roles", r"(?<=[N+])N", "+"))
        .select("*", F.posexplode(F.split("roles", "")))
        .where("col = 'N'")
        .withColumn("start", F.col("pos") + 1)
        .withColumn(
            "length", F.expr(r"length(regexp_substr(substr(roles, start), r'N\+*'))")
        )
    )
    return _as_mentions(spans_df)


def _get_article_bodies(observations_df: DataFrame, bodies_df: DataFrame) -> DataFrame:
    return (
        spread(bodies_df)
        .selectExpr("observation_id AS id", "body")
        .join(observations_df, "id", "left_semi")
    )


def _stretches(
    tokenized_df: DataFrame,
    names_df: DataFrame,
    first_token_key: Callable[[Column], Column],
    join_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per candidate span (`start`, `length`) of `tokens` whose `tag` may match one of the names.

    `names_df` has the columns `(tag, length, first)`. A span is generated only if the key of its first token passes a
    Bloom filter on `first`, and kept only if its text passes a Bloom filter on `tag`, so few false positives reach a
    join. A Bloom filter check evaluates its input five times, so both inputs are precomputed.
    """
    might_contain_first = build_bloom_filter(names_df.select("first"))
    might_contain_tag = build_bloom_filter(names_df.select("tag"))
    lengths = names_df.agg(F.collect_set("length")).first()[0]
    # With a non-outer explode, Spark adds an empty-array filter that tokenizes each text two more times.
    exploded_df = tokenized_df.select(
        "*", F.posexplode_outer("tokens").alias("before", "token")
    ).where("token IS NOT NULL")
    spans_df = (
        with_pushdown_barrier(exploded_df, "first", first_token_key(F.col("token")))
        .where(might_contain_first(F.col("first")))
        .withColumn("start", F.col("before") + 1)
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .where("before + length <= size(tokens)")
    )
    return with_pushdown_barrier(
        spans_df, "tag", join_tokens(F.slice("tokens", "start", "length"))
    ).where(might_contain_tag(F.col("tag")))


def _as_mentions(spans_df: DataFrame) -> DataFrame:
    """Return `(observation_id, sentence, start, end, tag, lead, trail)`, the last two being left and right context."""
    start = F.col("start")
    end = F.col("start") + F.col("length")
    lead_length = F.least(start - 1, F.lit(CONTEXT_TOKENS))
    contexts = {
        "lead": F.slice("tokens", start - lead_length, lead_length),
        "trail": F.slice("tokens", end, CONTEXT_TOKENS),
    }
    return spans_df.select(
        "observation_id",
        "sentence",
        "start",
        end.alias("end"),
        spelling(F.slice("tokens", start, F.col("length"))).alias("tag"),
        *(
            F.lower(F.array_join(context, " ")).alias(name)
            for name, context in contexts.items()
        ),
    )
