"""Allow or block pages by their URL, with SQL functions alone.

A few hand-written rules for sites and paths come first. All other pages are blocked if their
canonical URL is on a list, which may be of any length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from callmetry.llm import urls
from callmetry.llm.bloom import BlockedBloomFilter
from callmetry.llm.joins import ROW_COUNT_COLUMN, salted_join
from callmetry.sources.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a lower-case host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The host and path, such as ``example.net/en/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Give every row of ``pages`` a verdict, repeated rows and null ids included.

    A blocked Bloom filter of the list clears most pages where they lie. Only its possible hits
    are shuffled to an exact hash join, so a false hit costs time and never changes a verdict.

    A URL that is null or has no ``://`` has an empty host and path, fits no rule, is on no list
    and is allowed. Such entries of the list are ignored.

    Args:
        pages: ``page_id`` and ``url``.
        blocklist: The ``url`` of each page to block, in any spelling and with any repeats.
        rules: The longest that fits a page decides; of equally long ones, the first.
        bits_per_url: The size of the filter.

    Returns:
        ``page_id``, ``host``, ``path``, the deciding ``rule`` or null, ``verdict``,
        ``canonical_url`` and whether that is ``listed``.
    """
    key, url = "canonical_url", col("url")
    entries = blocklist.select(urls.canonicalize_url(url).alias(key)).distinct()
    listed, n_listed = materialize_with_metric(entries, count(key))
    bloom = BlockedBloomFilter.of(listed, key, n_listed, bits_per_url)

    parts = {
        "host": urls.host(url),
        "path": urls.path(url),
        key: urls.canonicalize_url(url),
    }
    parsed = pages.select(
        "page_id", *(part.alias(name) for name, part in parts.items())
    )
    probed = materialize(bloom.probe(parsed, key, "suspect"))
    suspects = probed.filter("suspect")
    distinct_suspects = suspects.groupBy(key).agg(count("*").alias(ROW_COUNT_COLUMN))
    confirmed = materialize(
        distinct_suspects.join(listed.hint("shuffle_hash"), key, "left_semi")
    )
    checked = salted_join(suspects, confirmed, [key], "left").unionByName(
        probed.filter(~col("suspect")), allowMissingColumns=True
    )

    is_listed = col(ROW_COUNT_COLUMN).isNotNull()
    rule = _first_matching_rule(rules)
    return checked.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(is_listed, BLOCK), lit(ALLOW)).alias("verdict"),
        key,
        is_listed.alias("listed"),
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*fitting, lit(None).cast("struct<name:string,verdict:string>"))
