"""Finding leaked credentials in texts, with a random forest that removes false positives.

A pattern proposes candidates: long runs of letters, digits and a few signs,
any value assigned to a name like password, secret or token, passwords in URLs,
and what authorization headers carry.  Most of them
are harmless (digests, paths, identifiers, shouted words, placeholders), so a
forest trained on labelled findings judges each by its length, its changes
between kinds of characters, how much of it dictionary words cover, whether it
belongs to a path, and the words beside it.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled findings the forest is trained on, at most.
FIT_ROWS = 20_000
DICTIONARY_WORDS = 300
CONTEXT_CHARS = 40
STRIDE = 200
RUN = (r"(?<![A-Za-z0-9+/_\-])(?:(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}|[A-Z0-9]{16,})"
       r"(?![A-Za-z0-9+/_\-])")
# What stands before an assigned value: a name, perhaps with an ending as in SECRET_KEY, and a sign.
NAME = (r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credential|(?:api|access|private|auth).?key)s?"
        r"(?:[_\-0-9A-Z][\w\-]{0,12})?")
SIGN = r"[=:]{1,2}>?[ \t]{0,8}[\"'`]?"
# A quoted value ends at its quotation mark, another at a space, without the punctuation before that.
# The first looks back are quick and rule out nearly every place.
ASSIGNED = (rf"(?<=[=:> \t\"'`])(?<![\w,;.!?)][ \t])(?<={SIGN})(?<={NAME}[\"'`]?[ \t]{{0,8}}{SIGN})"
            r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|(?<=`)[^`\r\n]+(?=`)"
            r"|(?!=|:?>)[^\s\"'`]\S*?(?=[,;.)\]}\"'`]*(?:\s|$)))")
# A password between a URL's user name and host, and the value of an authorization header.
URL_LOGIN = r"://[^\s/:@]{0,64}:"
HEADER = r"(?i:authorization)[\"']?[ \t]{0,4}[:=][ \t]{0,4}[\"']?(?i:basic|bearer) "
LOGIN = (rf"(?<=:)(?<={URL_LOGIN})[^\s/@]+(?=@)|(?<=[cCrR] )(?<={HEADER})[^\s\"',;]+"
         r"|(?<=[rR] )(?<=\b(?i:bearer) )(?=[A-Za-z._~+/\-]*[0-9])[A-Za-z0-9._~+/=\-]{6,}")
CANDIDATE = f"{ASSIGNED}|{LOGIN}|{RUN}"
# Values that stand for a credential, or for none.
PLACEHOLDER = (r"^(?i:null|none|nil|true|false|required|optional|string|text|changeme|redacted|hidden)$|^[*x.]+$"
               r"|^\$\{|^\$[A-Z_]+$|^%\w+%$|^<.*>$|^\{\{|^[A-Za-z_][\w.]*\(")
# Words beside a credential, and words beside other long identifiers.
SECRET_WORDS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|auth|credential|bearer|private)"
OTHER_WORDS = r"(?i)(commit|sha-?\d*|md5|checksum|digest|hash|uuid|guid|revision|etag|build|version|trace|order|page)"
FEATURES = ["length", "changes", "digits", "upper", "hexadecimal", "variety", "coverage", "path", "assigned",
            "secret_words", "other_words", "signs", "placeholder", "login"]


def common_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The words of three letters or more that most documents of `docs` (text) hold."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0)))
    return [row.word for row in docs.select(F.explode(words).alias("word")).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(most).collect()]


def describe(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """`findings` (candidate, before, after) with the feature columns of the forest."""
    c, n = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / n
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    covered: Column = F.lit(0.0)
    if dictionary:
        words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w)))
        covered = 1 - F.length(F.regexp_replace(F.lower(c), words, "")) / n
    return findings.withColumns({
        "length": n.cast("double"),
        "changes": share(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "hexadecimal": flag(c.rlike("^[0-9a-f]+$")),
        "variety": F.size(F.array_distinct(F.split(c, ""))) / n,
        "coverage": covered,
        "path": flag(F.col("before").rlike(r"[/\\.@]$") | F.col("after").rlike(r"^[/\\.@]\w") | c.rlike("/.*/")),
        "assigned": flag(F.col("before").rlike(r"""[=:]>?\s*["'`]?$""")),
        "secret_words": flag(F.col("before").rlike(SECRET_WORDS)),
        "other_words": flag(F.col("before").rlike(OTHER_WORDS)),
        "signs": share("[^A-Za-z0-9]"),
        "placeholder": flag(c.rlike(PLACEHOLDER)),
        "login": flag((F.col("before").rlike(URL_LOGIN + "$") & F.col("after").startswith("@"))
                      | F.col("before").rlike(r"\b(?i:basic|bearer) $")),
    })


def _vectors(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(findings, dictionary))


def fit_forest(labelled: DataFrame, dictionary: list[str], fit_rows: int = FIT_ROWS) -> Model | None:
    """A forest from labelled findings: candidate, before, after, is_secret (0 or 1).

    At most `fit_rows` of them are used, chosen by a hash.  Null labels and
    candidates are left out.  None where secrets or harmless findings are missing,
    since then there is nothing to tell apart.
    """
    rows = labelled.select("candidate", F.coalesce("before", F.lit("")).alias("before"),
                           F.coalesce("after", F.lit("")).alias("after"), F.col("is_secret").cast("double").alias("label")) \
        .where("candidate != '' and label is not null") \
        .orderBy(F.xxhash64("candidate", "before"), "candidate", "before", "after", "label").limit(fit_rows)
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return RandomForestClassifier(numTrees=30, maxDepth=7, seed=5, featuresCol="features", labelCol="label").fit(
        _vectors(rows, dictionary))


def _occurrences(text: Column) -> Column:
    """An array of `position, candidate, before, after`, one for each occurrence of a candidate in `text`.

    The text is split at its candidates; a position is the length of all that
    stands before.  Lengths are added up by runs of STRIDE, so a text of many
    candidates does not add all of them for each.
    """
    parts = F.arrays_zip(F.split(text, CANDIDATE, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("candidate"))
    size = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["candidate"]), F.lit(0))
    total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda a, b: a + b)
    joined = lambda some: F.array_join(F.transform(some, lambda p: F.concat(p["gap"], F.coalesce(p["candidate"], F.lit("")))), "")
    # Each array is bound to a name by a transform of one element, so it is worked out once.
    bind = lambda value, body: F.flatten(F.transform(F.array(value), body))

    def located(parts: Column, sizes: Column, runs: Column) -> Column:
        def one(part: Column, i: Column) -> Column:
            run = F.floor(i / STRIDE).cast("int")
            start = total(F.slice(runs, F.lit(1), run)) + total(F.slice(sizes, run * STRIDE + 1, i % STRIDE))
            near = F.greatest(F.lit(0), i - CONTEXT_CHARS)
            before = F.concat(joined(F.slice(parts, near + 1, i - near)), part["gap"])
            after = joined(F.slice(parts, i + 2, F.lit(CONTEXT_CHARS)))
            return F.struct((start + F.length(part["gap"]) + 1).alias("position"), part["candidate"].alias("candidate"),
                            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
                            F.left(after, F.lit(CONTEXT_CHARS)).alias("after"))
        return F.filter(F.transform(parts, one), lambda found: found["candidate"].isNotNull())

    runs = lambda sizes: F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / STRIDE).cast("int")),
                                     lambda run: total(F.slice(sizes, run * STRIDE + 1, F.lit(STRIDE))))
    return bind(parts, lambda p: bind(F.transform(p, size), lambda s: bind(runs(s), lambda r: located(p, s, r))))


def find_candidates(docs: DataFrame) -> DataFrame:
    """`doc_id, position, candidate, before, after` of every occurrence of a candidate in each row of `docs`.

    `position` counts characters from 1.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.inline(_occurrences(F.col("text"))))


def scan_secrets(docs: DataFrame, forest: Model | None, dictionary: list[str]) -> DataFrame:
    """`doc_id, position, candidate, probability, is_secret` for every candidate in `docs` (doc_id, text).

    Null and empty texts have no candidates; one that a text repeats is judged
    at each place by what stands there.  Repeated rows and null doc_ids are scanned as they are.  Other
    columns are ignored.  Without a forest every candidate counts as a secret,
    with a null probability.
    """
    if forest is None:
        return find_candidates(docs).select("doc_id", "position", "candidate", F.lit(None).cast("double").alias("probability"),
                                            F.lit(True).alias("is_secret"))
    judged = forest.transform(_vectors(find_candidates(docs), dictionary))
    return judged.select("doc_id", "position", "candidate",
                         F.get(vector_to_array("probability"), F.lit(1)).alias("probability")) \
        .withColumn("is_secret", F.col("probability") >= 0.5)
