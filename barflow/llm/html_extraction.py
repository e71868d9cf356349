"""Main text extraction from web pages using per-host template detection.

Each page is serialized as a token stream: for each block, its DOM path hash followed by its words. The streams of a
host's distinct pages are concatenated and indexed with a suffix array. Runs (token n-grams) shared by many pages form
the host's template. Blocks covered by the template are removed, and the unique content between them is kept.

Large hosts are split into shards of bounded size, each with its own suffix array, and the shard counts are summed.
Runs whose count bounds straddle a support threshold are recounted exactly, so sharding never changes a template.

Boilerplate specific to one section of a large site may not reach the relative support threshold. Runs outside articles
are therefore also counted exactly, and added to the template at a fixed page count regardless of the host's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.frames import null_to_empty, settle, utf8
from barflow.llm.html_blocks import IN_ARTICLE, Block, extract_content_blocks
from barflow.llm.tasks import (
    map_rows,
    is_run_start,
    sorted_distinct,
    hash_windows,
    hash_words,
)
from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.session import Setting, materialize

# Target page count and maximum bytes of HTML per shard. Each shard builds one suffix array.
SHARD_PAGES = Setting("spark.barflow.llm.shardPages", 256)
SHARD_BYTES = Setting("spark.barflow.llm.shardBytes", 16 << 20)

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Maximum number of page hashes a task caches to deduplicate pages before the shuffle.
_MAX_CACHED_PAGES = 500_000
_STREAMS_SCHEMA = "host string, shard int, stream binary, around binary"
# Per-shard run counts. ``slack`` is the maximum page count of a run that the shard does not report.
# ``around`` and ``times`` hold the runs outside articles and their counts.
_COUNTS_SCHEMA = "host string, pages int, slack int, run array<bigint>, n array<int>, around array<bigint>, times array<int>"


def _find_frequent_suffixes(
    tokens: np.ndarray, depth: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens, keeping intervals where at least ``min_count`` share that prefix.

    Returns the suffix positions and their interval ids. Each round of prefix doubling prunes the suffixes that fall
    below ``min_count``, which removes nearly all of them after a few tokens.
    """
    positions = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        intervals = np.cumsum(is_run_start(keys[order]))
        is_frequent = np.bincount(intervals)[intervals] >= min_count
        positions = positions[order][is_frequent]
        intervals = intervals[is_frequent]
        if prefix_length == depth:
            return positions, intervals

        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[positions] = intervals
        positions = positions[ranks[positions + step] > 0]
        keys = ranks[positions] << 32 | ranks[positions + step]
        prefix_length = prefix_length + step


def count_shared_runs(
    pages: Sequence[np.ndarray], run_tokens: int, min_support: int = 2
) -> dict[int, int]:
    """Map the hash of each run that occurs in at least ``min_support`` of the ``pages`` to its page count."""
    tokens = np.concatenate(pages)
    page_indices = np.arange(len(pages)).repeat([len(page) for page in pages])
    positions, intervals = _find_frequent_suffixes(tokens, run_tokens, min_support)
    within_page = page_indices[positions] == page_indices[positions + run_tokens - 1]
    positions = positions[within_page]
    intervals = intervals[within_page]
    support = np.bincount(
        sorted_distinct(intervals << 32 | page_indices[positions]) >> 32
    )[intervals]
    selected = is_run_start(intervals) & (support >= min_support)
    hashes = hash_windows(tokens, run_tokens).view(np.int64)
    return dict(zip(hashes[positions[selected]].tolist(), support[selected].tolist()))


def _serialize_tokens(blocks: Sequence[Block]) -> bytes:
    """Serialize a page's blocks as space-separated tokens."""
    return " ".join(f"\0{block.path:x} {block.text}" for block in blocks).encode()


def _count_block_tokens(blocks: Sequence[Block]) -> np.ndarray:
    """Return the number of tokens in each block, including its path token."""
    return np.array([block.text.count(" ") + 2 for block in blocks])


def _parse_blocks(html: bytes) -> list[Block]:
    return extract_content_blocks(html.decode(errors="replace"))


def _pack_run_hashes(condition: Column) -> Column:
    """Aggregate the distinct run hashes that match ``condition`` into a sorted binary value, eight bytes per hash."""
    runs = F.sort_array(F.collect_set(F.when(condition, F.col("run"))))
    return F.unhex(
        F.concat_ws("", F.transform(runs, lambda run: F.lpad(F.hex(run), 16, "0")))
    )


def _unpack_run_hashes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, ">i8").astype(np.int64)


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum support for a run, as both a count (``pages``) and a fraction (``share``) of a host's distinct pages."""

    pages: int
    share: float

    def __post_init__(self) -> None:
        if self.pages < 2 or self.share <= 0:
            raise ValueError("a quorum takes at least two pages and a share above 0")

    def is_met(self, count_col: str = "sharing") -> Column:
        """Return whether ``count_col`` meets the threshold, given the host's total in the ``pages`` column."""
        return (F.col(count_col) >= self.pages) & (
            F.col(count_col) / F.col("pages") >= self.share
        )


@dataclass(frozen=True)
class TemplateRule:
    """Classifies a block as template if frequent runs of ``run_tokens`` tokens cover at least ``coverage`` of it.

    Articles quote and copy each other, so the ``in_article`` support threshold is higher than ``around_article``. A
    block is in the article if the markup says so, or if its path holds the most non-template text on the page. A run
    found outside the article on ``section_pages`` distinct pages meets the lower threshold on a host of any size.
    """

    run_tokens: int = 6
    coverage: float = 0.7
    around_article: SupportThreshold = SupportThreshold(pages=2, share=0.2)
    in_article: SupportThreshold = SupportThreshold(pages=5, share=0.8)
    section_pages: int = 50

    def __post_init__(self) -> None:
        if self.section_pages < 2:
            raise ValueError("a section takes at least two pages")

    def runs_around(self, blocks: Sequence[Block]) -> np.ndarray:
        """Return the hashes of runs that overlap neither the marked-up article nor the path with the most text."""
        is_marked = [block.region == IN_ARTICLE or block.is_title for block in blocks]
        if (
            all(is_marked)
            or (sizes := _count_block_tokens(blocks)).sum() < self.run_tokens
        ):
            return np.empty(0, np.int64)
        _, path_indices = np.unique(
            [block.path for block in blocks], return_inverse=True
        )
        in_article = (
            path_indices == np.bincount(path_indices, sizes).argmax()
        ) | is_marked
        overlap = np.convolve(
            in_article.repeat(sizes), np.ones(self.run_tokens, int), "valid"
        )
        return hash_windows(
            hash_words(_serialize_tokens(blocks).split(b" ")), self.run_tokens
        ).view(np.int64)[overlap == 0]

    def token_streams(self, pages: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each page's host, shard (null for unsharded hosts), token stream and runs outside the article.

        Duplicate pages hash to the same shard and are deduplicated within each task on a best-effort basis.
        """
        seen = set()
        for host, html, num_shards in pages:
            blocks = _parse_blocks(html)
            stream = _serialize_tokens(blocks)
            outside_runs = self.runs_around(blocks).astype(">i8").tobytes()
            digest = xxhash.xxh3_64_intdigest(host.encode() + stream)
            if (
                stream
                and (page_hash := xxhash.xxh3_64_intdigest(outside_runs, digest))
                not in seen
            ):
                seen = set() if len(seen) >= _MAX_CACHED_PAGES else seen
                seen.add(page_hash)
                yield host, (
                    digest % num_shards if num_shards else None
                ), stream, outside_runs

    def count_runs(self, streams: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each shard's counts of runs shared by distinct pages and of runs outside articles.

        A run that reaches the relative threshold on a host also reaches it in at least one shard. To guarantee it is
        reported, a shard small enough for one page to reach that threshold also reports runs found on a single page.
        """
        min_share = min(self.around_article.share, self.in_article.share)
        for (host, shard), shard_rows in groupby(streams, itemgetter(0, 1)):
            outside_by_stream = defaultdict(set)
            for *_, stream, packed in shard_rows:
                outside_by_stream[stream].add(packed)
            pages = [hash_words(stream.split(b" ")) for stream in outside_by_stream]
            min_support = 1 if shard is not None and 1 / len(pages) >= min_share else 2
            runs = count_shared_runs(pages, self.run_tokens, min_support)
            page_runs = [
                sorted_distinct(_unpack_run_hashes(b"".join(packed)))
                for packed in outside_by_stream.values()
            ]
            outside_runs, counts = np.unique(
                np.concatenate(page_runs), return_counts=True
            )
            keep = counts >= (self.section_pages if shard is None else 1)
            yield host, len(pages), min_support - 1, list(runs), list(
                runs.values()
            ), outside_runs[keep], counts[keep].tolist()

    def find_runs(self, pages: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each page's host, a digest of its token stream, and the candidate runs that it contains."""
        for host, html, candidates in pages:
            stream = _serialize_tokens(_parse_blocks(html))
            runs = hash_windows(hash_words(stream.split(b" ")), self.run_tokens).view(
                np.int64
            )
            yield host, xxhash.xxh3_128_digest(stream), np.intersect1d(
                runs, _unpack_run_hashes(candidates)
            )

    def unique_blocks(
        self, blocks: Sequence[Block], common: np.ndarray, ubiquitous: np.ndarray
    ) -> list[Block]:
        """Filter out template blocks, given the sorted hashes of runs that meet the lower and higher thresholds."""
        sizes = _count_block_tokens(blocks)
        if sizes.sum() < self.run_tokens:
            return list(blocks)
        runs = hash_windows(
            hash_words(_serialize_tokens(blocks).split(b" ")), self.run_tokens
        ).view(np.int64)

        def is_covered(template: np.ndarray) -> np.ndarray:
            in_template = np.searchsorted(template, runs, "right") - np.searchsorted(
                template, runs
            )
            covered = np.convolve(in_template, np.ones(self.run_tokens, int)) > 0
            return (
                np.add.reduceat(covered, np.cumsum(sizes) - sizes, dtype=int)
                >= self.coverage * sizes
            )

        is_common = is_covered(common)
        _, path_indices = np.unique(
            [block.path for block in blocks], return_inverse=True
        )
        # Shared text only acts as a tiebreaker, which is needed when all of a page's text is duplicated elsewhere.
        in_body = (
            path_indices
            == np.bincount(path_indices, sizes * np.where(is_common, 1e-6, 1)).argmax()
        )
        in_article = in_body | [
            block.region == IN_ARTICLE or block.is_title for block in blocks
        ]
        return list(
            compress(blocks, ~np.where(in_article, is_covered(ubiquitous), is_common))
        )

    def main_texts(self, pages: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each page's id, URL and main text, removing the host's template if the row includes one."""
        for page_id, url, html, *template in pages:
            blocks = _parse_blocks(html)
            if any(template):
                blocks = self.unique_blocks(blocks, *map(_unpack_run_hashes, template))
            yield page_id, url, "\n".join(block.text for block in blocks)


def _extract_host() -> Column:
    return F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1).alias(
        "host"
    )


def _count_runs_by_shard(host_pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return one row of run counts per host and shard."""
    spark = host_pages.sparkSession
    num_shards = F.greatest(
        F.count("*") / SHARD_PAGES.get(spark),
        F.sum(F.length("html")) / SHARD_BYTES.get(spark),
    )
    large_hosts = broadcast_if_small(
        host_pages.groupBy("host")
        .agg(F.ceil(num_shards).alias("shards"))
        .filter("shards > 1")
    )
    streams = map_rows(
        lookup_join(host_pages, large_hosts, ["host"], "left"),
        rule.token_streams,
        _STREAMS_SCHEMA,
    )
    by_shard = streams.repartition("host", "shard").sortWithinPartitions(
        "host", "shard"
    )
    return materialize(map_rows(by_shard, rule.count_runs, _COUNTS_SCHEMA))


def _find_section_runs(counts: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each ``run`` found outside the article on at least ``rule.section_pages`` pages of a ``host``."""
    exploded = counts.select("host", F.inline(F.arrays_zip("around", "times")))
    run_counts = exploded.groupBy("host", F.col("around").alias("run")).agg(
        F.sum("times").alias("sharing")
    )
    return run_counts.filter(F.col("sharing") >= rule.section_pages)


def _merge_shard_counts(counts: DataFrame) -> DataFrame:
    """Sum shard counts into lower (``sharing``) and upper (``at_most``) bounds on each candidate run's page count."""
    host_totals = counts.groupBy("host").agg(
        F.sum("pages").alias("pages"), F.sum("slack").alias("all_slack")
    )
    run_counts = (
        counts.select("host", "slack", F.inline(F.arrays_zip("run", "n")))
        .groupBy("host", "run")
        .agg(F.sum("n").alias("sharing"), F.sum("slack").alias("slack"))
    )
    upper_bound = F.col("sharing") + F.col("all_slack") - F.col("slack")
    return lookup_join(run_counts, host_totals, ["host"]).select(
        "host", "run", "pages", "sharing", upper_bound.alias("at_most")
    )


def _recount_runs(
    host_pages: DataFrame, runs: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Replace ``sharing`` with the exact distinct page count for ``runs``. Only the affected hosts are reparsed."""
    candidates = broadcast_if_small(
        runs.groupBy("host").agg(_pack_run_hashes(F.lit(True)).alias("wanted"))
    )
    pages = lookup_join(host_pages, candidates, ["host"]).select(
        "host", "html", "wanted"
    )
    return (
        map_rows(
            pages, rule.find_runs, "host string, digest binary, runs array<bigint>"
        )
        .distinct()
        .select("host", F.explode("runs").alias("run"))
        .groupBy("host", "run")
        .agg(F.count("*").alias("sharing"))
        .join(runs.drop("sharing"), ["host", "run"])
    )


def learn_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return the packed hashes of the ``common`` and ``ubiquitous`` runs for each ``host`` that has a template.

    Support thresholds apply to all of a host's distinct pages, regardless of sharding. Template size is bounded by
    the host's mean page length divided by the threshold's ``share``, plus section-specific notices and footers.
    """
    outside = rule.around_article
    inside = rule.in_article
    host_pages = pages.select(_extract_host(), utf8("html").alias("html")).filter(
        "host != ''"
    )
    needs_recount = (outside.is_met() != outside.is_met("at_most")) | (
        inside.is_met() != inside.is_met("at_most")
    )

    def build_templates() -> DataFrame:
        counts = _count_runs_by_shard(host_pages, rule)
        runs = materialize(
            _merge_shard_counts(counts).filter(
                outside.is_met("at_most") | inside.is_met("at_most")
            )
        )
        if not runs.filter(needs_recount).isEmpty():
            runs = runs.filter(~needs_recount).unionByName(
                _recount_runs(host_pages, runs.filter(needs_recount), rule)
            )
        return (
            runs.select(
                "host",
                "run",
                outside.is_met().alias("around"),
                inside.is_met().alias("inside"),
            )
            .union(
                _find_section_runs(counts, rule).select(
                    "host", "run", F.lit(True), F.lit(False)
                )
            )
            .groupBy("host")
            .agg(
                _pack_run_hashes(F.col("around")).alias("common"),
                _pack_run_hashes(F.col("inside")).alias("ubiquitous"),
            )
            .filter(F.length("common") + F.length("ubiquitous") > 0)
        )

    return settle(pages.sparkSession, build_templates)


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url`` and ``text`` (a line per block).

    ``templates`` may come from an earlier crawl; by default they are learned from ``pages``. Null or empty HTML
    yields empty text. A page with no host, or the only page on its host, is filtered by its markup alone. Duplicate
    rows count as one page and all get the same result.
    """
    templates = broadcast_if_small(
        learn_templates(pages, rule) if templates is None else templates
    )
    id_columns = F.col("page_id").cast("bigint"), F.col("url").cast("string")
    host_pages = pages.select(_extract_host(), *id_columns, utf8("html").alias("html"))
    joined = lookup_join(host_pages, templates, ["host"], "left").select(
        "page_id", "url", "html", "common", "ubiquitous"
    )
    return map_rows(joined, rule.main_texts, "page_id bigint, url string, text string")
