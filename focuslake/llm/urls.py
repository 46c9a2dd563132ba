"""URL classification based on host and path tokens.

Concatenated names such as ``cheappills`` are segmented into their most likely words using a unigram
model and the Viterbi algorithm. Multinomial naive Bayes then scores the host and path words. Each
distinct address and name is processed once. Both models are stored as DataFrames and applied with
joins, so neither vocabulary has a size limit.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from focuslake.llm.steps import create_local_dataframe, map_rows, checkpoint_step

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate gambling, pornography, pill shops, spam or advertising.
BLOCKED_WORDS = (
    "ads adult bets betting casino escort pills poker porn spam viagra xxx".split()
)
MAX_WORD_LENGTH = 24
# Minimum frequency of each known word, as a fraction of the total word count.
_KNOWN_WORD_SHARE = 1e-4


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_matching_rule(host: Column, path: Column, rules: Collection[str]) -> Column:
    """Return the longest matching ``host/path`` rule, breaking ties by code point order.

    A rule matches its host and all subdomains when the rule's path is a prefix of the URL path.
    """
    matches = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, path_prefix = rule.partition("/")
        host_matches = (host == domain) | host.endswith(f".{domain}")
        matches.append(
            F.when(host_matches & path.startswith(slash + path_prefix), rule)
        )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


@dataclass(frozen=True)
class Segmenter:
    """Unigram word segmenter. The ``cost`` of each ``word`` is its negative log probability."""

    costs: DataFrame
    unknown_letter_cost: float

    @classmethod
    def train(cls, texts: DataFrame, known_words: Collection[str] = ()) -> "Segmenter":
        """Train on word counts from the ``text`` column, always including ``known_words``."""
        word_counts = checkpoint_step(
            texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0)))
            .groupBy("col")
            .count()
            .select(F.lower("col").alias("word"), "count")
            .filter(F.length("word") <= MAX_WORD_LENGTH)
        )
        total = (word_counts.agg(F.sum("count")).first()[0] or 0) + len(known_words) + 1
        pseudocounts = [
            (word, 1 + int(total * _KNOWN_WORD_SHARE)) for word in known_words
        ]
        costs = (
            word_counts.union(
                create_local_dataframe(
                    texts.sparkSession, pseudocounts, "word string, count long"
                )
            )
            .groupBy("word")
            .agg(F.log(total / F.sum("count")).alias("cost"))
        )
        return cls(checkpoint_step(costs), log(total) + 1)

    def segment(self, names: DataFrame) -> DataFrame:
        """Split each distinct ``name`` into ``words``, keeping runs of unmatched letters intact."""
        unknown_letter_cost = self.unknown_letter_cost

        def segment_name(name: str, *lattice: np.ndarray) -> Iterator[tuple]:
            edges = zip(*(column.tolist() for column in lattice))
            yield name, viterbi(name, edges, unknown_letter_cost)

        names = checkpoint_step(
            names.select("name", F.xxhash64("name").alias("key")).distinct()
        )
        max_length = F.least(F.lit(MAX_WORD_LENGTH), F.size("letters") - F.col("start"))
        lattices = (
            names.select("key", F.split("name", "").alias("letters"))
            .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("letters") - 1)))
            .withColumn("length", F.explode(F.sequence(F.lit(1), max_length)))
            .withColumn(
                "word",
                F.array_join(F.slice("letters", F.col("start") + 1, "length"), ""),
            )
            .join(self.costs, "word")
            .groupBy("key")
            .agg(F.collect_list(F.struct("start", "length", "cost")).alias("edges"))
        )
        names_with_edges = (
            names.join(lattices, "key", "left")
            .withColumn("edges", F.coalesce("edges", F.array()))
            .select("name", "edges.start", "edges.length", "edges.cost")
        )
        return checkpoint_step(
            map_rows(names_with_edges, segment_name, "name string, words array<string>")
        )


def viterbi(
    name: str, edges: Iterator[tuple[int, int, float]], unknown_letter_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of ``name``, given (start, length, cost) word edges.

    Ties are broken in favor of the longer last word.
    """
    incoming_edges = [
        [(end - 1, unknown_letter_cost, True)] for end in range(len(name) + 1)
    ]
    for start, length, cost in edges:
        incoming_edges[start + length].append((start, cost, False))
    best = [(0.0, 0, False)]
    for candidates in incoming_edges[1:]:
        best.append(
            min(
                (best[start][0] + cost, start, is_unknown)
                for start, cost, is_unknown in candidates
            )
        )
    words, end = [], len(name)
    while end:
        _, start, is_unknown = best[end]
        while is_unknown and best[start][2]:
            start -= 1
        words.append(name[start:end])
        end = start
    return words[::-1]


def with_url_words(urls: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Parse the ``url`` column into ``host``, ``path``, ``host_words`` and ``path_words``.

    A URL that is null or has no ``://`` yields an empty host and path and no words. Duplicate rows
    are preserved, and the input columns are nested in a ``row`` struct to avoid name collisions.
    """
    parsed_urls = urls.select(
        F.struct("*").alias("row"),
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    ).withColumn("address", F.unhex(F.sha1(F.concat("host", "path"))))
    decoded_path = F.coalesce(F.try_url_decode("path"), "path")
    names = checkpoint_step(
        parsed_urls.select("address", "host", "path")
        .distinct()
        .select(
            "address",
            F.posexplode(
                F.array(
                    _extract_letter_runs(F.col("host")),
                    _extract_letter_runs(decoded_path),
                )
            ),
        )
        .select("address", (F.col("pos") == 0).alias("in_host"), F.posexplode("col"))
        .withColumnRenamed("col", "name")
    )

    def collect_ordered_words(condition: Column) -> Column:
        parts = F.sort_array(
            F.collect_list(F.when(condition, F.struct("pos", "words")))
        )
        return F.flatten(parts["words"])

    words = checkpoint_step(
        names.join(segmenter.segment(names), "name")
        .groupBy("address")
        .agg(
            collect_ordered_words(F.col("in_host")).alias("host_words"),
            collect_ordered_words(~F.col("in_host")).alias("path_words"),
        )
    )
    filled_columns = {
        name: F.coalesce(name, F.array()) for name in ("host_words", "path_words")
    }
    return checkpoint_step(
        parsed_urls.join(words, "address", "left").withColumns(filled_columns)
    )


def _url_tokens() -> Column:
    """Explode words into tokens, prefixing path words to distinguish them from host words."""
    path_tokens = F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    return F.explode(F.concat("host_words", path_tokens)).alias("token")


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes model with prior log odds of blocking and a weight per ``token``."""

    prior: float
    weights: DataFrame

    @classmethod
    def train(
        cls, tokenized_urls: DataFrame, is_blocked: Column, smoothing: float = 0.05
    ) -> "UrlClassifier":
        """Train on the rows from ``with_url_words`` where ``is_blocked`` is not null.

        If either class has no examples, the prior and weights are zero and every URL scores 0.5.
        """
        examples = tokenized_urls.withColumn("blocked", is_blocked).filter(
            "blocked is not null"
        )
        blocked_count = F.count_if("blocked").alias("bad")
        allowed_count = F.count_if(~F.col("blocked")).alias("good")
        counts = checkpoint_step(
            examples.select("blocked", _url_tokens())
            .groupBy("token")
            .agg(blocked_count, allowed_count)
        )
        num_blocked_urls, num_allowed_urls = examples.agg(
            blocked_count, allowed_count
        ).first()
        if not (num_blocked_urls and num_allowed_urls):
            return cls(0.0, counts.select("token", F.lit(0.0).alias("weight")))
        smoothed_blocked = F.col("bad") + smoothing
        smoothed_allowed = F.col("good") + smoothing
        total_blocked, total_allowed = counts.agg(
            F.sum(smoothed_blocked), F.sum(smoothed_allowed)
        ).first()
        weight = F.log(smoothed_blocked / F.lit(total_blocked)) - F.log(
            smoothed_allowed / F.lit(total_allowed)
        )
        return cls(
            log(num_blocked_urls / num_allowed_urls),
            counts.select("token", weight.alias("weight")),
        )

    def judge(self, tokenized_urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
        """Add ``block_score`` (0 to 1), ``rule`` and ``verdict`` to ``with_url_words`` output.

        ``rules`` maps ``host/path`` to a verdict, and the longest match takes precedence. If no
        rule matches, a URL is blocked only if its score exceeds 0.5. Unseen tokens are ignored.
        """
        log_likelihood_ratios = checkpoint_step(
            tokenized_urls.select("address", "host_words", "path_words")
            .distinct()
            .select("address", _url_tokens())
            .join(self.weights, "token")
            .groupBy("address")
            .agg(
                F.sum(F.col("weight").cast("decimal(18, 9)"))
                .cast("double")
                .alias("evidence")
            )
        )
        log_odds = self.prior + F.coalesce("evidence", F.lit(0.0))
        blocking_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
        is_blocked = F.when(
            F.col("rule").isNull(), F.col("block_score") > 0.5
        ).otherwise(F.col("rule").isin(blocking_rules))
        return (
            tokenized_urls.join(log_likelihood_ratios, "address", "left")
            .withColumn("block_score", 0.5 + 0.5 * F.tanh(log_odds / 2))
            .withColumn(
                "rule", longest_matching_rule(F.col("host"), F.col("path"), rules)
            )
            .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
            .drop("address", "evidence")
        )
