"""Identify languages by combining text, markup and URL signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the corpus itself by aggregating the text-only probabilities. Priors are
smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the whole corpus. All estimates
are leave-one-out, so a page's own text is not counted twice.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.llm.corpus import (
    document_id,
    read_corpus_table,
    row_key,
    sanitize_text,
    join_row_results,
)
from cartlore.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    language_code,
    train_language_profiles,
)
from cartlore.llm.web_pages import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, scratch_scope

# Maps each language to the TLDs of countries where it is the main written language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": ("eg", "sa"),
    "cs": ("cz",),
    "da": ("dk",),
    "de": ("at", "de"),
    "el": ("gr",),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fi": ("fi",),
    "fr": ("fr",),
    "hu": ("hu",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ro": ("ro",),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "uk": ("ua",),
    "vi": ("vn",),
    "zh": ("cn", "tw"),
}

# Assumed accuracy of a declared language and of a country TLD, before updating with corpus statistics.
_DECLARATION_TRUST = 0.9
_SUFFIX_TRUST = 0.7

_HOST_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    key: str = "page_id",
    min_confidence: float = 0.65,
    wanted: Collection[str] | None = None,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Identify the language of each row from its ``text``, ``declared`` language tag and ``address``.

    Null values and declared languages without a profile contribute no evidence. Text that has no letters or matches
    no profile is undetermined. Text is never truncated. Every row produces one result and contributes to the priors,
    including duplicates and rows with a null key. Ties are broken by language code. Other columns are ignored, and
    empty input returns no rows.

    Args:
        min_confidence: minimum posterior probability of the top language for a row to be marked ``kept``.
        wanted: languages to keep. Defaults to all languages with a profile.
        prior_strength: weight of each level's prior in the level below, as a pseudo-count of pages.

    Returns:
        The key, ``language``, ``confidence`` and ``kept``, plus ``text_language`` and ``declared`` for comparison.
    """
    codes = [*profiles.languages, UNDETERMINED]
    declared = language_code(F.col("declared"))
    features = pages.select(
        F.col(key).alias("key"),
        declared.alias("declared"),
        extract_host(F.col("address")).alias("host"),
        sanitize_text(),
    )
    supported_declaration = F.when(
        F.col("declared").isin(list(profiles.languages)), F.col("declared")
    ).otherwise("")
    likelihood_sql = "transform(log_likelihoods, x -> if(n_grams = 0, 0, exp(x - array_max(log_likelihoods))))"
    with scratch_scope(pages.sparkSession) as materialize_result:
        scored = materialize(
            profiles.weigh_texts(features)
            .withColumns(
                {
                    "claim": supported_declaration,
                    "belief": F.expr(likelihood_sql),
                    "serial": F.monotonically_increasing_id(),
                }
            )
            .withColumn("belief", _normalise_weights("belief"))
        )
        host_stats = materialize(_sum_probabilities_by_host(scored, len(codes)))
        # Small enough to broadcast: one row per supported declared language.
        declaration_stats = F.broadcast(
            materialize(_sum_probabilities_by_declaration(scored, len(codes)))
        )
        enriched = join_lookup(scored, host_stats, "host", spread_by="serial").join(
            declaration_stats, "claim"
        )
        with_posterior = enriched.withColumn(
            "posterior", _joint_probabilities(codes, prior_strength)
        )
        predictions = with_posterior.withColumn(
            "posterior", _normalise_weights("posterior")
        ).select(
            "key",
            _most_likely_language("posterior", codes).alias("language"),
            F.array_max("posterior").alias("confidence"),
            _most_likely_language("belief", codes).alias("text_language"),
            "declared",
        )
        is_wanted = F.col("language").isin(
            list(profiles.languages if wanted is None else wanted)
        )
        is_kept = (is_wanted & (F.col("confidence") >= min_confidence)).alias("kept")
        columns = (
            F.col("key").alias(key),
            "language",
            "confidence",
            is_kept,
            "text_language",
            "declared",
        )
        return materialize_result(predictions.select(*columns))


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalise_weights(column: str) -> Column:
    """Normalise an array of weights to sum to 1. An all-zero array is unchanged."""

    def divide_by_total(total: Column) -> Column:
        return F.transform(
            column, lambda weight: F.zeroifnull(F.try_divide(weight, total))
        )

    return F.aggregate(
        column, F.lit(0.0), lambda total, weight: total + weight, divide_by_total
    )


def _most_likely_language(column: str, codes: Sequence[str]) -> Column:
    max_position = F.array_position(column, F.array_max(column)).cast("int")
    return F.when(
        F.array_max(column) > 0, F.element_at(F.lit(list(codes)), max_position)
    ).otherwise(UNDETERMINED)


def _elementwise_sum(column: str, array_size: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({column}[{i}])' for i in range(array_size))})"
    )


def _sum_probabilities_by_host(scored: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per ``host`` with text-only probabilities summed at host, domain and TLD level."""
    hosts = scored.groupBy("host").agg(
        _elementwise_sum("belief", num_languages).alias("host_sums")
    )
    hosts = materialize(
        hosts.withColumns(
            {
                "domain": extract_domain(F.col("host")),
                "suffix": extract_tld(F.col("host")),
            }
        )
    )
    enriched = hosts
    for level in ("domain", "suffix"):
        sums = hosts.groupBy(level).agg(
            _elementwise_sum("host_sums", num_languages).alias(f"{level}_sums")
        )
        enriched = join_lookup(enriched, sums, level, spread_by="host", keys_like=hosts)
    return enriched.withColumns(
        {f"{level}_pages": _array_sum(f"{level}_sums") for level in _HOST_LEVELS}
    )


def _sum_probabilities_by_declaration(
    scored: DataFrame, num_languages: int
) -> DataFrame:
    """Sum text-only probabilities per declared language (``claim``), over all declaring pages, and over all pages."""
    declarations = scored.groupBy("claim").agg(
        _elementwise_sum("belief", num_languages).alias("claim_sums")
    )

    def global_sum_where(condition: Column) -> Column:
        terms = (
            F.when(condition, F.col("claim_sums")[i]).otherwise(0)
            for i in range(num_languages)
        )
        return F.array(*(F.sum(term).over(Window.partitionBy()) for term in terms))

    sums = {
        "claiming_sums": global_sum_where(F.col("claim") != ""),
        "corpus_sums": global_sum_where(F.lit(True)),
    }
    return declarations.withColumns(sums).withColumn(
        "corpus_pages", _array_sum("corpus_sums")
    )


def _joint_probabilities(codes: Sequence[str], strength: float) -> Column:
    """Multiply the text likelihood, host prior and declaration likelihood for each language."""
    own_page_count = (F.col("n_grams") > 0).cast("int")
    tld_matches = (
        F.when(F.col("suffix").isin(*COUNTRY_TLDS_BY_LANGUAGE.get(code, ())), i)
        for i, code in enumerate(codes)
    )
    tld_index = F.coalesce(*tld_matches)
    declared_index = F.array_position(F.lit(list(codes)), F.col("claim")) - 1
    num_profiles = len(codes) - 1

    def joint_probability(text_prob: Column, index: Column) -> Column:
        def leave_one_out(sums_column: str) -> Column:
            return F.greatest(F.col(sums_column)[index] - text_prob, F.lit(0.0))

        prior = (leave_one_out("corpus_sums") + strength / len(codes)) / (
            F.col("corpus_pages") - own_page_count + strength
        )
        prior = F.coalesce(
            (1 - _SUFFIX_TRUST) * prior
            + _SUFFIX_TRUST * (tld_index == index).cast("int"),
            prior,
        )
        for level in _HOST_LEVELS:
            has_level = (F.col(level) != "").cast("int")
            other_page_count = has_level * (F.col(f"{level}_pages") - own_page_count)
            prior = (has_level * leave_one_out(f"{level}_sums") + strength * prior) / (
                other_page_count + strength
            )
        declaration_prior = (
            F.when(index == declared_index, _DECLARATION_TRUST)
            .when(index == num_profiles, 1 / max(num_profiles, 1))
            .otherwise((1 - _DECLARATION_TRUST) / max(num_profiles - 1, 1))
        )
        declaration_prob = (
            leave_one_out("claim_sums") + strength * declaration_prior
        ) / (leave_one_out("claiming_sums") + strength)
        return (
            text_prob
            * prior
            * F.when(declared_index >= 0, declaration_prob).otherwise(1)
        )

    return F.transform("belief", joint_probability)


def identify_web_page_languages(
    pages: DataFrame, profiles: LanguageProfiles, **options: object
) -> DataFrame:
    """Run ``identify_languages`` on raw pages with ``page_id``, ``url`` and ``html`` columns."""
    html = F.col("html").cast("string")
    features = extract_visible_text(html).alias("text"), extract_declared_language(
        html
    ).alias("declared")
    return identify_languages(
        pages.select("page_id", *features, F.col("url").alias("address")),
        profiles,
        **options,
    )


def _identify_document_languages(
    documents: DataFrame, key: Column, profiles: LanguageProfiles, **options: object
) -> DataFrame:
    features = "text", F.col("lang").alias("declared"), F.col("source").alias("address")
    return identify_languages(
        documents.select(key.alias("key"), *features), profiles, "key", **options
    )


def identify_document_languages(
    documents: DataFrame, profiles: LanguageProfiles, **options: object
) -> DataFrame:
    """Run ``identify_languages`` keyed by ``doc_id``, with ``lang`` as ``declared`` and ``source`` as ``address``."""
    return _identify_document_languages(
        documents, document_id(), profiles, **options
    ).withColumnRenamed("key", "doc_id")


def keep_identified(
    documents: DataFrame, profiles: LanguageProfiles, **options: object
) -> DataFrame:
    """Filter to documents that ``identify_document_languages`` marks ``kept``, setting ``lang`` to the prediction.

    All other columns are preserved. If there are no language profiles, the input is returned unchanged.
    """
    if not profiles.languages:
        return documents
    key = row_key("text", "lang", "source")
    predictions = _identify_document_languages(
        documents, key, profiles, **options
    ).withColumnRenamed("key", "row_key")
    accepted = materialize(
        predictions.filter("kept")
        .groupBy("row_key")
        .agg(F.min("language").alias("language"))
    )
    relabelled = (
        F.col("document").withField("lang", F.col("language")).alias("document")
    )
    return (
        join_row_results(documents, key, accepted, "inner")
        .select(relabelled)
        .select("document.*")
    )


def corpus_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document, using profiles trained on the document labels."""
    documents = read_corpus_table(spark, data_dir)
    profiles = train_language_profiles(documents)
    pages = identify_web_page_languages(
        read_corpus_table(spark, data_dir, "pages"), profiles
    )
    combined = identify_document_languages(documents, profiles).unionByName(
        pages, allowMissingColumns=True
    )
    return combined.select("doc_id", *pages.columns)
