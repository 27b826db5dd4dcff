"""Detect licence notices with a paragraph classifier, using DataFrame functions only.

A multinomial logistic regression over binary unigram and bigram features assigns each paragraph a
licence family or the class *unknown*, whose probability is calibrated on held-out examples. A
prediction is *confirmed* if the closest template belongs to the same family and meets the
similarity threshold.

The model is fitted with MLlib. Its size is bounded by the templates, so the weights are embedded in
the scoring expression as a literal, and a scan is a single pass without a shuffle.
"""

import json
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, product
from math import ceil

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    log,
    log1p,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cagebook.llm import documents
from cagebook.llm.license_templates import (
    NEGATIVE_EXAMPLES,
    LICENSE_NAMES,
    TEMPLATES,
    UNKNOWN,
)
from cagebook.sinks.scratch import materialize, release_materialized

CLASSES = [UNKNOWN, *TEMPLATES]

# Include non-ASCII letters so that a vocabulary word never matches inside a foreign word.
_WORD_PATTERN = "[a-z0-9\u00c0-\u1fff]+"
_NOTICE_HINT_PATTERN = (
    "(?i)licen[cs]|copyright|rights|proprietary|permi[st]|public domain| under "
)
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
_UNFINISHED_SENTENCE_PATTERN = r"[\p{L}\p{N}][^\p{L}\p{N}.!?]*+\z"
_EXAMPLES_PER_CLASS = 400
_NUM_CONTEXTS = 256


def _extract_ngrams(text: str) -> list[str]:
    words = re.findall(_WORD_PATTERN, text.lower())
    return list(dict.fromkeys([*words, *map(" ".join, pairwise(words))]))


_TEXTS_BY_CLASS = {UNKNOWN: NEGATIVE_EXAMPLES} | TEMPLATES
# Spark map lookups are linear scans, so put the most common features first.
_NGRAM_COUNTS = Counter(
    gram
    for texts in _TEXTS_BY_CLASS.values()
    for text in texts
    for gram in _extract_ngrams(text)
)
VOCABULARY = [gram for gram, _ in _NGRAM_COUNTS.most_common()]


@dataclass(frozen=True)
class LicenseModel:
    """Weights per feature and class, plus Platt scaling parameters for the *unknown* log odds."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    slope: float
    shift: float


def train_classifier(docs: DataFrame, background_rows: int = 3000) -> LicenseModel:
    """Train the classifier on augmented templates and background paragraphs from the corpus.

    Up to ``background_rows`` paragraphs are sampled by hash from those with no licence keywords.
    They serve as *unknown* examples and as surrounding context for half of the notices. One example
    in five is held out for calibration. If the input is empty, only the templates are used.
    """
    background = materialize(_sample_background(docs, background_rows))
    vectorizer = CountVectorizerModel.from_vocabulary(VOCABULARY, "grams", "features")
    # The training set is small, and a single sorted partition makes the fit reproducible.
    examples = materialize(
        _build_training_examples(background).repartition(1).sortWithinPartitions("draw")
    )
    vectors = vectorizer.transform(examples)
    is_held_out = pmod("draw", lit(5)) == 0
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50, tol=1e-4
    ).fit(vectors.filter(~is_held_out))
    held_out = lr_model.transform(vectors.filter(is_held_out))
    slope, shift = _fit_platt_scaling(
        held_out.withColumn("logits", vector_to_array("rawPrediction"))
    )
    release_materialized(background, examples)
    weights = lr_model.coefficientMatrix.toArray().T.round(3).tolist()
    return LicenseModel(
        dict(zip(VOCABULARY, weights)), list(lr_model.interceptVector), slope, shift
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    *,
    separator: str = "\n",
    max_unknown: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and ``licenses``, the paragraphs classified as notices, for every row.

    Each notice has ``start`` and ``end`` offsets in code points, the most likely ``family`` and its
    ``probability``, the closest ``template``, the ``similarity`` (the fraction of that template's
    unigrams and bigrams found in the paragraph) and a ``confirmed`` flag. Ties between families are
    broken by name. If no ``model`` is given, one is trained on ``docs``.

    If ``separator`` is a single line break, each group of lines wrapped in mid-sentence is also
    classified as a whole. The group is reported if none of its lines is, or if it confirms a family
    that none of its lines confirms, in which case it replaces its unconfirmed lines.

    Null or empty text yields no licences, and long text is never truncated. Duplicate rows are all
    returned. Other columns are ignored, and empty input gives an empty result.
    """
    model, text = model or train_classifier(docs), documents.text()
    weights = _json_literal(model.weights, "map<string, array<double>>")

    def featurize(paragraph: Column) -> Column:
        grams = _extract_features(_words(paragraph["text"]))
        return _named_struct(
            number=paragraph["number"], length=length(paragraph["text"]), grams=grams
        )

    def add_logits(paragraph: Column) -> Column:
        def add_gram_weights(acc: Column, gram: Column) -> Column:
            return zip_with(acc, weights[gram], lambda total, weight: total + weight)

        intercepts = _json_literal(model.intercepts, "array<double>")
        return paragraph.withField(
            "logits", aggregate(paragraph["grams"], intercepts, add_gram_weights)
        )

    def add_unknown_probability(paragraph: Column) -> Column:
        log_odds = model.slope * _unknown_log_odds(paragraph["logits"]) + model.shift
        return paragraph.withField("unknown", 1 / (1 + exp(-log_odds)))

    def build_notice(paragraph: Column) -> Column:
        logits = _family_logits(paragraph["logits"])
        family = lit(CLASSES)[array_position(logits, array_max(logits))]
        max_softmax = exp(array_max(logits) - _log_sum_exp(logits))
        prefix = call_function(
            "substring_index", text, lit(separator), paragraph["number"]
        )
        start = when(
            paragraph["number"] > 0, length(prefix) + len(separator)
        ).otherwise(0)
        return _bind_once(
            _find_closest_template(paragraph["grams"]),
            lambda closest: _named_struct(
                start=start,
                end=start + paragraph["length"],
                family=family,
                probability=(1 - paragraph["unknown"]) * max_softmax,
                template=closest["template"],
                similarity=closest["similarity"],
                confirmed=(closest["family"] == family)
                & (closest["similarity"] >= min_similarity),
            ),
        )

    def scan_line_group(group: Column) -> Column:
        lines = group["lines"]
        first_line_no = group["first"]
        single_lines = transform(
            lines, lambda line, i: _named_struct(text=line, number=first_line_no + i)
        )
        joined_lines = array(
            _named_struct(text=array_join(lines, separator), number=first_line_no)
        )
        paragraphs = when(
            F.size(lines) > 1, concat(joined_lines, single_lines)
        ).otherwise(single_lines)
        scored = transform(transform(paragraphs, featurize), add_logits)
        calibrated = transform(scored, add_unknown_probability)
        candidates = F.filter(
            calibrated, lambda paragraph: paragraph["unknown"] < max_unknown
        )
        return _bind_once(transform(candidates, build_notice), _deduplicate_notices)

    may_wrap = separator.count("\n") == 1
    line_groups = _bind_once(
        split(text, re.escape(separator)),
        lambda lines: _group_wrapped_lines(lines, may_wrap),
    )
    return docs.select(
        "doc_id", flatten(transform(line_groups, scan_line_group)).alias("licenses")
    )


def _group_wrapped_lines(lines: Column, may_wrap: bool) -> Column:
    """Group wrapped lines into structs of the ``lines`` and the index of the ``first`` one.

    An unwrapped line forms its own group.
    """

    def is_group_start(line_no: Column) -> Column:
        is_mid_sentence = lit(may_wrap) & get(lines, line_no - 1).rlike(
            _UNFINISHED_SENTENCE_PATTERN
        )
        return ~coalesce(
            is_mid_sentence & get(lines, line_no).rlike(_ALPHANUMERIC_PATTERN),
            lit(False),
        )

    def build_group(start: Column, next_start: Column) -> Column:
        group_lines = F.slice(lines, start + 1, next_start - start)
        return when(
            next_start.isNotNull(), _named_struct(lines=group_lines, first=start)
        )

    return _bind_once(
        F.filter(sequence(lit(0), F.size(lines)), is_group_start),
        lambda starts: array_compact(
            zip_with(starts, F.slice(starts, 2, F.size(starts)), build_group)
        ),
    )


def _deduplicate_notices(notices: Column) -> Column:
    """Drop a line group's superseded notices. The whole-group notice, if any, must come first."""

    def is_within(inner: Column, outer: Column) -> Column:
        is_shorter = inner["end"] - inner["start"] < outer["end"] - outer["start"]
        return (
            (outer["start"] <= inner["start"])
            & (inner["end"] <= outer["end"])
            & is_shorter
        )

    def supersedes(other: Column, notice: Column) -> Column:
        confirms_family = other["confirmed"] & (other["family"] == notice["family"])
        line_supersedes_group = is_within(other, notice) & (
            confirms_family | ~notice["confirmed"]
        )
        return line_supersedes_group | (
            is_within(notice, other) & other["confirmed"] & ~notice["confirmed"]
        )

    def should_keep(notice: Column, index: Column) -> Column:
        candidates = when(index == 0, notices).otherwise(F.slice(notices, 1, 1))
        return ~exists(candidates, lambda other: supersedes(other, notice))

    return F.filter(notices, should_keep)


def _json_literal(value, schema: str) -> Column:
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _extract_features(words: Column) -> Column:
    """Return the distinct unigrams and bigrams that are in the vocabulary.

    Out-of-vocabulary words become null, so they never form a bigram.
    """
    unigrams, bigrams = (
        ", ".join(f"'{gram}'" for gram in VOCABULARY if (" " in gram) == is_bigram)
        for is_bigram in (False, True)
    )
    return call_function(
        "transform",
        array(
            call_function(
                "transform", words, expr(f"w -> if(w IN ({unigrams}), w, NULL)")
            )
        ),
        expr(f"""known -> array_distinct(concat(array_compact(known), filter(
                zip_with(known, slice(known, 2, size(known)), (a, b) -> concat(a, ' ', b)),
                pair -> pair IN ({bigrams}))))"""),
    )[0]


def _family_logits(logits: Column) -> Column:
    return F.slice(logits, 2, len(TEMPLATES))


def _log_sum_exp(values: Column) -> Column:
    def shifted_log_sum_exp(max_value: Column) -> Column:
        return max_value + log(
            aggregate(values, lit(0.0), lambda acc, x: acc + exp(x - max_value))
        )

    return _bind_once(array_max(values), shifted_log_sum_exp)


def _unknown_log_odds(logits: Column) -> Column:
    return logits[0] - _log_sum_exp(_family_logits(logits))


def _find_closest_template(grams: Column) -> Column:
    """Return the template with the highest fraction of its n-grams in ``grams``, longest on ties."""
    templates = [
        {"family": family, "text": text, "grams": _extract_ngrams(text)}
        for family, texts in TEMPLATES.items()
        for text in texts
    ]

    def score_template(template: Column) -> Column:
        size = F.size(template["grams"])
        similarity = F.size(array_intersect(template["grams"], grams)) / size
        return _named_struct(
            similarity=similarity,
            size=size,
            family=template["family"],
            template=template["text"],
        )

    schema = "array<struct<family: string, text: string, grams: array<string>>>"
    return array_max(transform(_json_literal(templates, schema), score_template))


def _sample_background(docs: DataFrame, max_rows: int) -> DataFrame:
    sample_modulus = max(1, ceil(docs.count() / max(max_rows, 1)))
    return (
        docs.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
        .select(explode(split(documents.text(), "\n")).alias("paragraph"))
        .filter(~col("paragraph").rlike(_NOTICE_HINT_PATTERN))
        .select(
            xxhash64("paragraph").alias("draw"),
            _extract_features(_words(col("paragraph"))).alias("grams"),
        )
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )


def _build_training_examples(background: DataFrame) -> DataFrame:
    """Build training examples with ``label``, ``grams`` and a pseudorandom ``draw``.

    Word dropout removes a sixth of the words from each copy of a text. Words in licence names are
    never dropped: without "Lesser", for example, a notice would belong to a different family.
    """
    license_name_words = re.findall(
        _WORD_PATTERN, " ".join(map(" ".join, LICENSE_NAMES.values())).lower()
    )
    texts = [
        {
            "label": label,
            "text": text,
            "copies": ceil(_EXAMPLES_PER_CLASS / len(_TEXTS_BY_CLASS[name])),
        }
        for label, name in enumerate(CLASSES)
        for text in _TEXTS_BY_CLASS[name]
    ]
    retained_words = F.filter(
        _words(col("text")),
        lambda word, i: word.isin(sorted(set(license_name_words)))
        | (xxhash64("draw", i) % 6 != 0),
    )
    augmented = (
        background.sparkSession.range(1)
        .select(
            inline(
                _json_literal(
                    texts, "array<struct<label: int, text: string, copies: int>>"
                )
            )
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("draw", xxhash64("text", "copy"))
        .withColumn("own", _extract_features(retained_words))
        .withColumn("context", pmod(F.hash("draw"), lit(2 * _NUM_CONTEXTS)))
    )
    contexts = background.groupBy(
        pmod(F.hash("draw"), lit(_NUM_CONTEXTS)).alias("context")
    ).agg(min_by("grams", "draw").alias("around"))
    grams = array_union("own", coalesce("around", array()))
    notices = augmented.join(contexts, "context", "left").select(
        "draw", grams.alias("grams"), "label"
    )
    return notices.unionByName(background.withColumn("label", lit(0)))


def _fit_platt_scaling(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the Platt scaling slope and shift that minimize log loss for *unknown*."""
    grid = [
        {"slope": 2 ** (slope / 4), "shift": shift / 4}
        for slope, shift in product(range(-8, 5), range(-12, 13))
    ]
    log_odds = col("slope") * col("raw") + col("shift")
    loss = log1p(exp(when(col("label") == 0, -log_odds).otherwise(log_odds)))
    best = (
        held_out.select("label", _unknown_log_odds(col("logits")).alias("raw"))
        .select(
            "*",
            inline(_json_literal(grid, "array<struct<slope: double, shift: double>>")),
        )
        .groupBy("slope", "shift")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "slope", "shift")
        .first()
    )
    return best["slope"], best["shift"]
