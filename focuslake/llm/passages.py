"""Substring deduplication of exact and near-duplicate passages across documents.

Seeds are word k-mers. Each occurrence of a seed is matched with its earliest occurrence, so the
number of matches is linear, not quadratic, in the number of documents sharing a passage. Matches
between two documents are chained, and each chain is aligned over the words it spans.

Every short k-mer is a seed, so edited passages still contain seeds. Short seeds also identify the
regions that could be exact duplicates, where every k-mer of full passage length is used as a seed
too. This finds every exact duplicate, even if its parts first occurred in different documents.
To find edited versions of such passages, the remaining spans are aligned with other documents that
contain their seeds.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslake.llm.chaining import (
    Match,
    align_chain,
    build_chains,
    drop_redundant_matches,
)
from focuslake.llm.holders import PASSAGES_SCHEMA, find_remaining_passages
from focuslake.llm.links import group_exact_duplicates
from focuslake.llm.seeds import (
    PassageRules,
    first_occurrences,
    is_long_seed_start,
    find_shared_runs,
    find_verbatim_matches,
)
from focuslake.llm.steps import (
    attach,
    map_chunks,
    map_rows,
    deduplicate_by_id,
    checkpoint_step,
)
from focuslake.llm.words import (
    HASH_BYTES,
    WORD_PATTERN,
    Sequences,
    concat_ranges,
    hash_words,
)
from focuslake.operators.relational import might_contain_key

_CANDIDATES_SCHEMA = "node long, shared binary, holders binary, long_seeds long, words binary, fingerprint binary"


def deduplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each ``doc_id`` and its ``text``, with passages seen in earlier documents removed.

    ``passages`` lists the removed passages with their ``source_id`` and end-exclusive word offsets.
    ``removed_words`` counts their words; ``repeated_words`` also counts words that are retained
    because this document has the first occurrence. Repeats within a document are not removed.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows
    are deduplicated by id, keeping the maximum text. Rows with a null id and columns other than
    ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select(F.col("doc_id").alias("node"), "text"))
    passages = _find_passages(rules, texts)
    duplicate_spans = passages.select("node", "start", "end")
    source_spans = passages.select("source_id", "source_start", "source_end")
    passage_struct = F.struct(
        "start", "end", "source_id", "source_start", "source_end", "identity"
    )
    passages_by_doc = passages.groupBy("node").agg(
        F.sort_array(F.collect_list(passage_struct)).alias("passages")
    )
    doc_summaries = checkpoint_step(
        _merge_spans(duplicate_spans.union(source_spans), "repeated")
        .join(_merge_spans(duplicate_spans, "removed"), "node", "left")
        .join(passages_by_doc, "node", "left")
    )
    return attach(texts, doc_summaries, "node", "left").select(
        F.col("node").alias("doc_id"),
        F.coalesce("repeated_words", F.lit(0)).alias("repeated_words"),
        F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("passages", F.array()).alias("passages"),
        F.arrow_udf(_remove_spans, "string")("text", "removed_spans").alias("text"),
    )


def _find_passages(rules: PassageRules, texts: DataFrame) -> DataFrame:
    short_seed_runs = find_shared_runs(texts, rules.seed_words)
    candidates = checkpoint_step(
        _find_candidate_documents(rules, texts, short_seed_runs)
    )
    word_count = (F.length("words") / HASH_BYTES).cast("int")
    members = group_exact_duplicates(
        candidates.select("node", "fingerprint", word_count.alias("end"))
    )
    representatives = members.filter("node = representative").select("node")
    duplicate_doc_matches = members.filter("node != representative").select(
        "node", "representative", F.lit(0), "end", F.lit(0)
    )
    verbatim_matches = find_verbatim_matches(
        rules, candidates.filter("long_seeds > 0"), representatives
    )
    short_seed_matches = attach(
        short_seed_runs.filter("source_id < node").drop("holders"),
        representatives,
        "node",
    )
    matches = short_seed_matches.union(verbatim_matches).union(duplicate_doc_matches)
    passages = checkpoint_step(
        _align_chains(
            rules, _chain_matches(rules, matches), candidates.select("node", "words")
        )
    )
    return passages.union(find_remaining_passages(rules, candidates, passages))


def _find_candidate_documents(
    rules: PassageRules, texts: DataFrame, short_seed_runs: DataFrame
) -> DataFrame:
    """Return documents whose shared seeds could form a passage, with the seed positions.

    ``long_seeds`` counts the passage-length windows of consecutive shared seeds, where an exact
    duplicate is possible.
    """

    def find_batch_candidates(
        nodes: pa.Array, texts: pa.Array, runs: pa.Array
    ) -> list[pa.Array]:
        words = hash_words(pc.ascii_lower(texts))
        kmers = words.ngrams(rules.seed_words)
        first_seen, kmer_ids = first_occurrences(kmers)
        starts, ends, run_doc_counts = runs.flatten().to_numpy().reshape(-1, 3).T
        starts, run_lengths = starts.copy(), ends - starts - rules.seed_words + 1
        starts += np.repeat(kmers.bounds[:-1], runs.value_lengths().to_numpy() // 3)
        doc_counts = np.full(len(first_seen), -1)
        doc_counts[
            kmer_ids[np.repeat(starts, run_lengths) + concat_ranges(run_lengths)]
        ] = np.repeat(run_doc_counts, run_lengths)
        doc_counts = doc_counts[kmer_ids]
        is_candidate = np.zeros(len(kmer_ids), bool)
        seed_indices = Sequences(np.arange(len(kmer_ids)), kmers.bounds).select(
            doc_counts >= 0
        )
        is_candidate[
            seed_indices.values[
                rules.stretches(seed_indices, rules.min_source_words).values
            ]
        ] = True
        shared_positions = Sequences(kmers.positions(), kmers.bounds).select(
            is_candidate
        )
        log_doc_counts = Sequences(
            np.frexp(doc_counts[is_candidate])[1], shared_positions.bounds
        )
        seed_columns = shared_positions.to_binary(np.int32), log_doc_counts.to_binary(
            np.int8
        )
        long_seed_counts = pa.array(
            shared_positions.select(
                is_long_seed_start(rules, shared_positions)
            ).lengths()
        )
        columns = (
            nodes,
            *seed_columns,
            long_seed_counts,
            words.to_binary(),
            words.fingerprints(),
        )
        return [column.filter(shared_positions.lengths() > 0) for column in columns]

    doc_count_if_repeat = F.when(
        F.col("source_id") < F.col("node"), F.col("holders")
    ).otherwise(0)
    runs = short_seed_runs.groupBy("node").agg(
        F.flatten(F.collect_list(F.array("start", "end", doc_count_if_repeat)))
    )
    return map_chunks(
        attach(texts, runs.toDF("node", "runs"), "node"),
        find_batch_candidates,
        _CANDIDATES_SCHEMA,
    )


def _chain_matches(rules: PassageRules, matches: DataFrame) -> DataFrame:
    """Return chains of at least passage length, with the word ranges needed to align them.

    Shorter chains can be missing seeds that first occurred in a third document;
    ``find_remaining_passages`` handles those cases.
    """
    margin = rules.min_words

    def chain_pair_matches(
        node: int, source_id: int, flat_matches: np.ndarray
    ) -> Iterator[tuple]:
        pair_matches = map(Match._make, flat_matches.reshape(-1, 3).tolist())
        for chain in build_chains(
            drop_redundant_matches(pair_matches, rules.min_words)
        ):
            first, last = chain[0], chain[-1]
            if last.end - first.start >= rules.min_words:
                doc_range = [max(first.start - margin, 0), last.end + margin]
                source_range = [
                    max(first.source_start - margin, 0),
                    last.source_end + margin,
                ]
                yield node, source_id, [
                    n for match in chain for n in match
                ], doc_range, source_range

    # Most pairs share a single phrase by chance. Filtering them out first is much cheaper than
    # collecting their matches.
    pair_window = Window.partitionBy("node", "source_id")
    pairs = (
        matches.withColumn(
            "span", F.max("end").over(pair_window) - F.min("start").over(pair_window)
        )
        .filter(F.col("span") >= rules.min_words)
        .groupBy("node", "source_id")
        .agg(F.flatten(F.collect_list(F.array("start", "end", "source_start"))))
    )
    schema = (
        "node long, source_id long, chain array<int>, own array<int>, source array<int>"
    )
    return checkpoint_step(map_rows(pairs, chain_pair_matches, schema))


def _align_chains(
    rules: PassageRules, chains: DataFrame, doc_words: DataFrame
) -> DataFrame:
    """Align each chain, carrying only the word ranges it spans rather than the full documents."""

    def slice_words(range_col: str) -> Column:
        start_byte = F.col(range_col)[0] * HASH_BYTES
        end_byte = F.col(range_col)[1] * HASH_BYTES
        return F.substring("words", start_byte + 1, end_byte - start_byte)

    def align_row(
        node, source_id, flat_chain, offset, source_offset, words, source_words
    ):
        chain = flat_chain.reshape(-1, 3) - [offset, offset, source_offset]
        for start, end, source_start, source_end, identity in align_chain(
            np.frombuffer(words, np.int64).tolist(),
            np.frombuffer(source_words, np.int64).tolist(),
            [Match(*match) for match in chain.tolist()],
            rules.min_words,
            rules.min_identity,
        ):
            source_span = source_start + source_offset, source_end + source_offset
            yield node, source_id, start + offset, end + offset, *source_span, identity

    def prefilter_words(join_key: str) -> DataFrame:
        return doc_words.withColumnRenamed("node", join_key).filter(
            might_contain_key(chains.select(join_key))
        )

    with_source = (
        chains.join(prefilter_words("source_id"), "source_id")
        .withColumn("source_words", slice_words("source"))
        .drop("words")
    )
    alignment_inputs = with_source.join(prefilter_words("node"), "node").select(
        "node",
        "source_id",
        "chain",
        F.col("own")[0],
        F.col("source")[0],
        slice_words("own"),
        "source_words",
    )
    return map_rows(alignment_inputs, align_row, PASSAGES_SCHEMA)


def _merge_spans(spans: DataFrame, col_prefix: str) -> DataFrame:
    """Return the word count and sorted boundaries of the union of each document's spans."""
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("node", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("start", F.greatest("start", F.max("end").over(preceding_window)))
        .filter("start < end")
        .groupBy("node")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias(f"{col_prefix}_words"),
            F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias(
                f"{col_prefix}_spans"
            ),
        )
    )


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    """Remove the words between each pair of bounds, along with their trailing whitespace."""
    has_spans, cleaned_texts = bounds.is_valid(), []
    for text, span_bounds in zip(
        texts.filter(has_spans).to_pylist(), bounds.drop_null().to_pylist()
    ):
        parts = re.split(f"({WORD_PATTERN})", text)
        retained_bounds = [
            0,
            *(2 * word_index + 1 for word_index in span_bounds),
            len(parts),
        ]
        cleaned_texts.append(
            "".join(
                "".join(parts[start:end])
                for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
            )
        )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))
