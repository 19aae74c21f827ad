"""An exact Jaccard similarity self-join on word shingles, with adaptive prefix filtering.

Each document's shingles are sorted in a global order, rarest first. Two sets that must overlap in
``o`` shingles then share at least ``m`` among their first ``size - o + m``. A larger ``m`` scans
more postings but leaves fewer candidate pairs to verify, so each document uses the ``m`` with the
lowest estimated cost (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

Shingles unique to one document sort first and can never match, so only their count is kept.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, expr, greatest, lit, size

from headway.llm import arrays
from headway.llm.corpus import TEXT_KEY, select_keyed_texts, text_key, anti_join
from headway.llm.memory import map_batches
from headway.llm.repeated_keys import find_repeated_keys
from headway.operators.components import connected_components
from headway.operators.joins import shuffle_join, prepare_lookup_table
from headway.operators.ranking import first_row_per_group
from headway.sources.scratch import stage

MAX_MATCHES = 4
# Cost model: verifying this many shingles of a pair costs about as much as scanning one posting.
_SHINGLES_PER_POSTING = 8


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``n_words`` consecutive words after ASCII lowercasing; a shorter text forms one
    shingle. Null, empty and blank texts have no shingles and never match, nor do rows with a null
    id. Rows that share an id count as one document; if their texts differ, one is chosen
    deterministically. Texts are never truncated, other columns are ignored, and empty input yields
    no rows.

    ``members`` maps each ``doc_id`` that has shingles to ``set_id``, the smallest id with an
    identical shingle set. Only those representatives are compared.
    """

    def __init__(self, docs: DataFrame, n_words: int = 5, percent: int = 80) -> None:
        if n_words < 1 or not 0 < percent <= 100:
            raise ValueError("n_words must be positive, and percent from 1 to 100")
        self._percent = percent
        texts = select_keyed_texts(docs)
        summary_schema = "doc_id BIGINT, variant INT, size BIGINT, digest BINARY"
        self._rows = stage(
            map_batches(
                texts, partial(_summarise_shingle_sets, n_words=n_words), summary_schema
            )
        )
        valid_rows = self._rows.filter("doc_id IS NOT NULL AND size > 0")
        unique_docs = stage(first_row_per_group(valid_rows, ["doc_id"], "variant"))
        set_ids = stage(
            unique_docs.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        )
        self.members = stage(unique_docs.join(set_ids, "digest").drop("digest"))

        representatives = self.members.filter("doc_id = set_id")
        duplicate_keys = (
            valid_rows.join(representatives, list(TEXT_KEY), "anti")
            .select(*TEXT_KEY)
            .distinct()
        )
        texts = texts.filter("doc_id IS NOT NULL").join(
            prepare_lookup_table(duplicate_keys), list(TEXT_KEY), "anti"
        )
        self._sets = self._ordered_sets(
            texts, representatives.select("doc_id", "size"), n_words
        )

    def pairs(self) -> DataFrame:
        """Return all similar representative pairs: ``doc_id``, ``other_id``, ``n_shared``, ``n_all``.

        A near-duplicate cluster has quadratically many pairs; ``components`` avoids listing them.
        """
        return self._links_across(self._sets.withColumn("component", col("doc_id")))

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and the smallest id in its component.

        Each document is first compared only with the hub (most central document) of each prefix
        shingle, which connects a near-duplicate cluster in a few comparisons per member. The full
        join then runs between documents that are not yet connected, so every component is complete.
        """
        hub_edges = stage(self._links_to_hubs())
        remaining_edges = self._links_across(
            _with_component(self._sets, "doc_id", hub_edges)
        )
        labelled = _with_component(
            self.members, "set_id", hub_edges.union(remaining_edges)
        )
        return self._rows.join(
            labelled.select("doc_id", "component"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        )

    def _ordered_sets(
        self, texts: DataFrame, sizes: DataFrame, n_words: int
    ) -> DataFrame:
        """Return the shared ``shingles``, rarest first, of each document with enough to match."""
        n_shingles = sizes.agg(F.sum("size")).first()[0] or 0
        build_postings = partial(_build_postings, n_words=n_words)
        postings = stage(
            find_repeated_keys(
                texts, build_postings, "key BIGINT, doc_id BIGINT", n_shingles
            )
        )
        doc_frequencies = stage(
            postings.groupBy("key").agg(count("*").alias("n_holders"))
        )
        return stage(
            postings.join(doc_frequencies, "key")
            .groupBy("doc_id")
            .agg(expr("sort_array(collect_set(struct(n_holders, key))) AS shared"))
            .join(sizes, "doc_id")
            .withColumn("overlap", expr(f"({self._percent} * size + 99) DIV 100"))
            .filter("size(shared) >= overlap")
            .withColumn("matches", _choose_required_matches())
            .selectExpr(
                "doc_id", "size", "overlap", "matches", "shared.key AS shingles"
            )
        )

    def _prefixes(
        self, shingle_sets: DataFrame, overlap: str, matches: str
    ) -> DataFrame:
        """Explode each prefix into one row per shingle, with its positional bound ``room``.

        ``room`` is ``percent`` times the size of the largest set that could still match this one
        if this were their first shared shingle.
        """
        prefix = f"slice(shingles, 1, int(greatest(size(shingles) - {overlap} + {matches}, 0)))"
        columns = [name for name in shingle_sets.columns if name != "shingles"]
        size_bound = f"{100 + self._percent} * (n_shared - place) - {self._percent} * size AS room"
        return (
            shingle_sets.selectExpr(
                *columns, "bigint(size(shingles)) AS n_shared", f"{prefix} AS prefix"
            )
            .selectExpr(*columns, "n_shared", "posexplode(prefix) AS (place, shingle)")
            .selectExpr(*columns, "shingle", size_bound)
        )

    def _leaves_room(self, matches: str = "matches") -> str:
        """Build the positional filter as a SQL predicate.

        It holds if the shingle can be among the first ``matches`` that two similar sets share.
        """
        slack = f"{100 + self._percent} * ({matches} - 1)"
        return f"""
            {self._percent} * other_size <= room + {slack}
            AND {self._percent} * size <= other_room + {slack}
        """

    def _links_to_hubs(self) -> DataFrame:
        """Find similar pairs between documents and the hubs of their prefix shingles.

        A shingle's hub is the document containing it with the smallest fraction of rarer shingles.
        """
        probes = self._prefixes(self._sets, "overlap", "matches")
        hubs = first_row_per_group(
            probes, ["shingle"], "room / size DESC, doc_id"
        ).selectExpr(
            "shingle", "doc_id AS other_id", "size AS other_size", "room AS other_room"
        )
        return self._verified(shuffle_join(probes, stage(hubs), ["shingle"]))

    def _links_across(self, shingle_sets: DataFrame) -> DataFrame:
        """Find all similar pairs across components. The larger set of a pair is the probe side."""
        probes = self._prefixes(shingle_sets, "overlap", "matches")
        # A probe of at least the same size needs a larger overlap, so the indexed prefix is shorter.
        overlap = f"({2 * self._percent} * size + {99 + self._percent}) DIV {100 + self._percent}"
        index = stage(
            self._prefixes(shingle_sets, overlap, str(MAX_MATCHES)).selectExpr(
                "shingle",
                "doc_id AS other_id",
                *(f"{name} AS other_{name}" for name in ("component", "size", "room")),
            )
        )
        # Join one row per shingle and component first; expand to members only where one could match.
        probe_keys = ["shingle", "component"]
        index_keys = ["shingle", "other_component"]
        probe_bounds = probes.groupBy(*probe_keys).agg(
            expr("min(size) AS size"),
            expr("max(size) AS largest"),
            expr("max(room) AS room"),
            expr("max(matches) AS matches"),
        )
        index_bounds = index.groupBy(*index_keys).agg(
            expr("min(other_size) AS other_size"), expr("max(other_room) AS other_room")
        )
        component_pairs = self._meetings(stage(probe_bounds), stage(index_bounds))
        window_spec = "PARTITION BY doc_id, other_component ORDER BY room DESC"
        candidate_probes = (
            shuffle_join(
                probes,
                component_pairs.select("component", *index_bounds.columns),
                probe_keys,
            )
            .filter(f"other_size <= size AND {self._leaves_room()}")
            .drop("other_size", "other_room")
            .withColumn(
                "nth", expr(f"least(matches, row_number() OVER ({window_spec}))")
            )
        )
        # The probe's nth shingle in a component is at most its nth match with any member.
        prefix_matches = shuffle_join(candidate_probes, index, index_keys).filter(
            self._leaves_room("nth")
        )
        other_is_smaller = (
            "other_size < size OR other_size = size AND other_id < doc_id"
        )
        return self._verified(prefix_matches.filter(other_is_smaller))

    def _meetings(self, probe_bounds: DataFrame, index_bounds: DataFrame) -> DataFrame:
        """Find the shingles on which two components could match, given their best-case bounds.

        A similar pair's first shared shingle lies within the shortest prefixes. Near misses around
        a large cluster overlap only in the extended prefixes, so they are pruned early.
        """

        def join_bounds(probe_side: DataFrame, index_side: DataFrame) -> DataFrame:
            return (
                probe_side.join(index_side, "shingle")
                .filter("component != other_component AND other_size <= largest")
                .withColumn("size", greatest("size", "other_size"))
                .filter(self._leaves_room())
            )

        pair_keys = ["component", "other_component"]
        first_matches = join_bounds(
            probe_bounds.withColumn("matches", lit(1)), index_bounds
        )
        candidates = stage(first_matches.select(*pair_keys).distinct())
        probe_side = probe_bounds.join(
            candidates.select(pair_keys[0]).distinct(), pair_keys[0]
        )
        index_side = index_bounds.join(
            candidates.select(pair_keys[1]).distinct(), pair_keys[1]
        )
        return join_bounds(probe_side, index_side).join(candidates, pair_keys)

    def _verified(self, prefix_matches: DataFrame) -> DataFrame:
        """Return the pairs that have enough prefix matches and meet the Jaccard threshold."""
        size_filter = f"100 * least(size, other_size) >= {self._percent} * greatest(size, other_size)"
        candidates = (
            prefix_matches.filter(
                f"doc_id != other_id AND {size_filter} AND {self._leaves_room()}"
            )
            .groupBy("doc_id", "other_id", "size", "other_size", "matches")
            .count()
            .filter("count >= matches")
        )
        shingle_sets = self._sets.select("doc_id", "shingles")
        return (
            candidates.join(shingle_sets, "doc_id")
            .join(shingle_sets.toDF("other_id", "other_shingles"), "other_id")
            .withColumn("n_shared", size(array_intersect("shingles", "other_shingles")))
            .selectExpr(
                "doc_id",
                "other_id",
                "n_shared",
                "size + other_size - n_shared AS n_all",
            )
            .filter(f"100 * bigint(n_shared) >= {self._percent} * n_all")
        )


def drop_near_copies(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id per ``JaccardJoin`` component.

    Kept rows are unchanged. Rows that share an id are kept or dropped together, and rows with a
    null id or no words are kept.
    """
    duplicates = (
        JaccardJoin(docs, n_words, percent)
        .components()
        .filter("doc_id != component_id")
    )
    return anti_join(docs, {"doc_id": text_key()["doc_id"]}, duplicates)


def _choose_required_matches() -> Column:
    """Choose the cheapest match count ``m``. Scanning ``s`` postings leaves at most ``s / m`` pairs."""
    options = []
    for matches in range(1, MAX_MATCHES + 1):
        prefix = f"slice(shared.n_holders, 1, int(size(shared) - overlap + {matches}))"
        n_postings = (
            f"aggregate({prefix}, 0D, (total, n_holders) -> total + n_holders - 1)"
        )
        cost = f"{n_postings} * (1 + size / {_SHINGLES_PER_POSTING * matches})"
        options.append(
            f"if(overlap >= {matches}, struct({cost} AS cost, {matches} AS m), NULL)"
        )
    return expr(f"least({', '.join(options)}).m")


def _with_component(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest id connected to the id in ``id_column`` through ``edges``."""
    components = connected_components(edges, "doc_id", "other_id")
    min_ids = stage(components.groupBy("component").agg(F.min("id").alias("smallest")))
    labels = stage(
        components.join(min_ids, "component").selectExpr(
            f"id AS {id_column}", "smallest"
        )
    )
    labelled = df.join(labels, id_column, "left")
    return labelled.selectExpr(
        *df.columns, f"coalesce(smallest, {id_column}) AS component"
    )


def _build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    word_hashes = arrays.hash_strings(words)
    shingles = arrays.hash_windows(word_hashes, n_words)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= n_words:
            doc_shingles = np.sort(shingles[start : end - n_words + 1])
            shingle_sets.append(
                np.concatenate(
                    [
                        doc_shingles[:1],
                        doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                    ]
                )
            )
        else:
            shingle_sets.append(
                arrays.hash_windows(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def _summarise_shingle_sets(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches):
        shingle_sets = _build_shingle_sets(batch["text"], n_words)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        summary = {
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": digests,
        }
        yield pa.record_batch({name: batch[name] for name in TEXT_KEY} | summary)


def _build_postings(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches):
        shingle_sets = _build_shingle_sets(batch["text"], n_words)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        yield pa.record_batch(
            {"key": np.concatenate(shingle_sets).view(np.int64), "doc_id": doc_ids}
        )
