"""Finding passwords, keys and tokens in text, with DataFrame functions only.

One generous pattern finds the candidates: whatever is assigned to something, mixes digits or capitals into a word, or
begins like a provider's key. Most are dates, hashes, addresses or placeholders. A random forest, trained on findings
that someone has labelled, tells them apart by their length, their changes between kinds of characters, the share of
them that dictionary words cover, the document's path, and the words next to them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_by_doc_id
from tillhouse.llm.forest import Forest, fit_forest
from tillhouse.sources.scratch import materialize, scratch_scope

# Words that announce a credential, words that announce a harmless code, and how well-known providers begin their keys.
_SECRET_KEYWORDS = r"(?i)passw|pwd|secret|token|key|credential|auth|bearer"
_BENIGN_KEYWORDS = (
    r"(?i)commit|sha|md5|checksum|digest|hash|uuid|etag|version|example|\bid\b"
)
_PROVIDER_PREFIX = r"(?:AKIA|ASIA|AIza|eyJ|gh[pousr]_|glpat-|[sr]k[-_]|xox[abprs]-)"

# A value is a run of these characters. Whatever its length, it is a candidate if it has a provider's prefix or is
# assigned to an alarming name. With eight or more, it is enough to follow an equals sign or a colon, or to have a digit
# or a capital after a small letter.
_VALUE_CHAR = r"[A-Za-z0-9!#$%*+./@^_~-]"
_LONG_VALUE = rf"""(?={_VALUE_CHAR}{{8}})(?:(?<=[=:] ?["']?)|(?={_VALUE_CHAR}*?(?:[0-9]|[a-z][A-Z])))"""
_ASSIGNMENT = rf"""{_VALUE_CHAR}++["']?\]?[ \t]*+(?::=|=>|[=:])[ \t]*+["']?(?i:bearer +|basic +)?"""
_SECRET_ASSIGNMENT = (
    rf"(?={_ASSIGNMENT})(?={_VALUE_CHAR}*?(?:{_SECRET_KEYWORDS})){_ASSIGNMENT}"
)
_SECRET_ASSIGNMENT_BEFORE_VALUE = rf"{_SECRET_ASSIGNMENT}(?={_VALUE_CHAR})"
_UP_TO_CANDIDATE = rf"(?s){_SECRET_ASSIGNMENT_BEFORE_VALUE}|.+?(?:(?<!{_VALUE_CHAR})(?:{_LONG_VALUE}|(?={_PROVIDER_PREFIX})|{_SECRET_ASSIGNMENT_BEFORE_VALUE})|\z)"
_CANDIDATE = rf"^(?:{_VALUE_CHAR}{{8}}|{_VALUE_CHAR})(?:{_VALUE_CHAR}*(?<!\.))?(?:={{1,2}}(?![\w\"']))?"

# Words of which placeholders and identifiers are made, whatever else the corpus holds.
_COMMON_WORDS = (
    "access admin change config default dummy example false here insert name none null password placeholder "
    "redacted replace sample secret test token true user value xxxx your"
).split()
_WORD_LENGTHS = range(4, 13)
_CONTEXT_CHARACTERS = 48
_NEIGHBOURS = 3


@dataclass(frozen=True)
class SecretFeatures:
    """The words by which candidates are described: a dictionary, and the usual neighbours and parts of paths."""

    dictionary: Sequence[str]
    neighbours: Sequence[str]
    path_parts: Sequence[str]

    def describe(self, candidates: DataFrame) -> DataFrame:
        """Add ``features``, an array of numbers."""
        value, before = F.col("value"), F.col("before")
        length = F.greatest(F.length(value), F.lit(1))
        kinds = {
            "small": "[a-z]",
            "capital": "[A-Z]",
            "digit": "[0-9]",
            "mark": "[^A-Za-z0-9]",
        }.values()
        transitions = [
            f"{one}(?={other})" for one in kinds for other in kinds if one != other
        ]
        numbers = [
            length,
            *(
                F.regexp_count(value, F.lit(pattern)) / length
                for pattern in [*kinds, *transitions]
            ),
            F.regexp_count(value, F.lit("|".join(transitions))) / length,
            F.size(F.array_distinct(F.split(value, ""))) / length,
            F.translate(value, string.hexdigits, "") == "",
            value.rlike(f"^{_PROVIDER_PREFIX}"),
            dictionary_coverage("value", self.dictionary),
            before.rlike("""[=:] ?["']?$"""),
            *(
                F.array_join("words_before", " ").rlike(cues)
                for cues in (_SECRET_KEYWORDS, _BENIGN_KEYWORDS)
            ),
            *(F.array_contains("neighbours", word) for word in self.neighbours),
            *(F.array_contains("path_parts", part) for part in self.path_parts),
        ]
        features = F.array(*(number.cast("double") for number in numbers)).alias(
            "features"
        )
        return _with_context_words(candidates).select(*candidates.columns, features)


@dataclass(frozen=True)
class SecretModel:
    features: SecretFeatures
    forest: Forest


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Every possible secret, as ``doc_id``, ``path``, ``start`` (in characters, from 0) and ``value``.

    ``before`` and ``after`` are the nearest parts of its line, up to any other candidate. If the previous
    candidate is short or an alarming name, ``before`` reads on through it, since it may be what announces this one.

    Null and empty texts have none. Of rows that share a ``doc_id`` the greatest text is scanned, and rows without one
    are left out. Texts of any length are scanned whole, a null path is empty, other columns are ignored, and no
    documents give no rows.
    """
    docs = deduplicate_by_doc_id(
        docs.select("doc_id", "text", F.concat_ws("", path).alias("path"))
    )
    # The line feed makes sure that the first part is the one without a candidate; all others begin with theirs.
    parts = F.regexp_extract_all(
        F.concat(F.lit("\n"), "text"), F.lit(_UP_TO_CANDIDATE), 0
    )
    parts = docs.select(
        "doc_id", "path", F.posexplode_outer(parts).alias("number", "part")
    )
    parts = parts.withColumn("value", F.regexp_extract("part", _CANDIDATE, 0))
    rest = F.substr("part", F.length("value") + 1)
    is_context = (F.length("value") < 8) | F.col("part").rlike(
        rf"^{_SECRET_ASSIGNMENT}\z"
    )
    edges = parts.select(
        "doc_id",
        "path",
        "number",
        "value",
        F.length("part").alias("length"),
        F.substring_index(F.left(rest, F.lit(_CONTEXT_CHARACTERS)), "\n", 1).alias(
            "after"
        ),
        F.right(
            F.when(is_context, F.col("part")).otherwise(rest),
            F.lit(_CONTEXT_CHARACTERS),
        ).alias("ending"),
        is_context.alias("is_context"),
    )
    in_text = Window.partitionBy("doc_id").orderBy("number")
    start = F.sum("length").over(in_text.rowsBetween(Window.unboundedPreceding, -1)) - 1
    farther = F.when(
        F.lag("is_context").over(in_text), F.lag("ending", 2).over(in_text)
    )
    before = F.right(
        F.concat_ws("", farther, F.lag("ending").over(in_text)),
        F.lit(_CONTEXT_CHARACTERS),
    )
    placed = edges.withColumns(
        {"start": start, "before": F.substring_index(before, "\n", -1)}
    ).filter("number > 0")
    return placed.select("doc_id", "path", "start", "value", "before", "after")


def build_corpus_dictionary(docs: DataFrame, size: int = 5000) -> list[str]:
    """The ``size`` words of 4 to 12 ASCII letters that most texts hold, in lower case, if at least two do."""
    pattern = F.lit(rf"\b[A-Za-z]{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}+\b")
    words = docs.select(
        F.explode(
            F.array_distinct(F.regexp_extract_all(F.lower("text"), pattern, 0))
        ).alias("word")
    )
    common = (
        words.groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    return [row.word for row in common.collect()]


def dictionary_coverage(column: str, dictionary: Sequence[str]) -> Column:
    """The share of a value's bytes that lie within some word of a dictionary of lower-case words."""
    # As one SQL list, the words become a set without each passing between Python and the JVM.
    words = ", ".join(f"X'{word.encode().hex()}'" for word in dictionary) or "NULL"
    padded = f"CAST(lower(`{column}`) || ' ' AS BINARY)"
    lengths = ", ".join(map(str, _WORD_LENGTHS))
    longest_at = F.expr(
        f"transform(array({padded}), bytes -> transform(sequence(1, length(bytes)),"
        f" at -> array_max(filter(array({lengths}), n -> substring(bytes, at, n) IN ({words})))))[0]"
    )

    def advance(state: Column, longest: Column) -> Column:
        reach = F.greatest(state["reach"] - 1, longest)
        return F.struct(
            reach.alias("reach"),
            (state["covered"] + (reach > 0).cast("int")).alias("covered"),
        )

    walked = F.aggregate(
        longest_at,
        F.struct(F.lit(0).alias("reach"), F.lit(0).alias("covered")),
        advance,
    )
    return walked["covered"] / F.greatest(F.octet_length(column), F.lit(1))


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_findings: int = 10_000,
    trees: int = 24,
    depth: int = 9,
) -> SecretModel:
    """Learn from ``findings``: rows of ``find_candidates`` with a boolean ``is_secret``.

    The forest is grown on a repeatable draw of at most ``max_findings`` distinct findings. Those without a value or a
    label are ignored, and other nulls read as empty. Without any finding, every candidate counts as a secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    findings = (
        findings.select(columns)
        .dropna(subset=["value", "is_secret"])
        .fillna("")
        .distinct()
    )
    with scratch_scope(findings.sparkSession):
        drawn = materialize(
            findings.orderBy(F.xxhash64(*columns), *columns).limit(max_findings),
            "findings",
        )
        telling = [
            _most_discriminative_words(_with_context_words(drawn), column)
            for column in ("neighbours", "path_parts")
        ]
        features = SecretFeatures(sorted({*dictionary, *_COMMON_WORDS}), *telling)
        examples = features.describe(drawn).select(
            "features", F.col("is_secret").alias("label")
        )
        # In one partition, the draws of the forest don't depend on the cluster.
        return SecretModel(
            features,
            fit_forest(materialize(examples, "examples").coalesce(1), trees, depth),
        )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """The rows of ``find_candidates`` with the forest's ``score``, and ``is_secret`` if that reaches the threshold."""
    described = model.features.describe(find_candidates(docs, path))
    # Passing the features through a generator has them computed once, not wherever a tree looks at one.
    described = described.withColumn("features", F.explode(F.array("features")))
    scored = described.withColumn(
        "score", model.forest.probability(F.col("features"))
    ).drop("features")
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mark: str = "[SECRET]"
) -> DataFrame:
    """The scanned documents with all their columns, and with ``mark`` in the place of every secret of ``findings``."""
    span = F.struct("start", (F.col("start") + F.length("value")).alias("end"))
    secrets = (
        findings.filter("is_secret")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    rows = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(secrets, "doc_id", "left")
    )
    text = F.col("row.text")
    starts = F.array_prepend("spans.end", F.lit(0).cast("long"))
    ends = F.array_append("spans.start", F.length(text))
    kept = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    redacted = F.col("row").withField(
        "text", F.coalesce(F.array_join(kept, mark), text)
    )
    return rows.select(redacted.alias("row")).select("row.*")


def _with_context_words(candidates: DataFrame) -> DataFrame:
    def words(column: str) -> Column:
        return F.regexp_extract_all(F.lower(column), F.lit("[a-z][a-z0-9]+"), 0)

    before = F.slice(F.reverse(words("before")), 1, _NEIGHBOURS)
    neighbours = F.concat(before, F.slice(words("after"), 1, _NEIGHBOURS))
    return candidates.withColumns(
        {"words_before": before, "neighbours": neighbours, "path_parts": words("path")}
    )


def _most_discriminative_words(
    findings: DataFrame, column: str, count: int = 16
) -> list[str]:
    """The words of an array column whose findings differ most from the others in their share of secrets."""
    secret = F.col("is_secret").cast("int")
    usual = findings.agg(F.avg(secret)).first()[0] or 0.0
    words = findings.select(
        F.explode(F.array_distinct(column)).alias("word"), "is_secret"
    ).groupBy("word")
    ranked = words.agg((F.count("*") * (F.avg(secret) - usual) ** 2).alias("evidence"))
    return [
        row.word
        for row in ranked.orderBy(F.desc("evidence"), "word").limit(count).collect()
    ]
