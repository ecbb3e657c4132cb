"""URL filtering that also blocks the aliases of a blocked page.

Redirects and canonical links indicate that two URLs refer to the same page. The connected components of those links
form alias classes, and aliases that match no rule inherit the verdict of those that do.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    bool_or,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from tablekeeper.llm.components import label_components_by_min_node
from tablekeeper.llm.frames import evaluate_once, look_up
from tablekeeper.operators.skew import salted_join
from tablekeeper.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|fbclid|gclid)(=|$)"
# Comments and scripts are matched only to skip their contents.
_LINK_OR_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\b[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that start with ``path``, on a lower-case ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        well_formed = (
            self.host
            and self.host == self.host.lower()
            and "/" not in self.host
            and self.path[:1] in "/"
        )
        if self.verdict not in (ALLOW, BLOCK) or not well_formed:
            raise ValueError(f"not a rule: {self.verdict} {self.host} {self.path}")


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Return a verdict for each row of ``pages`` (``page_id``, ``url``, ``html``). Other columns are ignored.

    The result has ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_class`` (the minimum normalized URL
    among the page's aliases) and ``inherited_rule``. The longest matching rule determines the verdict, and allow wins
    ties. A page with no matching rule is blocked if one of its aliases is blocked and none is explicitly allowed.
    Aliases need not have been crawled. They come from canonical links and meta refresh tags in the HTML, and from
    ``redirects`` (``source`` and ``target`` URLs), such as a crawler's log of 3xx responses.

    A list of ``rules`` is inlined in the query plan, which scales to thousands. A blocklist of any size can be passed
    as a DataFrame with the fields of :class:`Rule` and is joined. Null paths default to ``/``, and malformed rows
    raise ``ValueError``.

    A URL that is null or has no ``://`` has an empty host and path and no aliases, and is allowed. HTML is never
    truncated; null HTML has no links. Duplicate rows are preserved, and empty input gives empty output.
    """
    rules = _build_rule_table(rules) if isinstance(rules, DataFrame) else rules
    pages = materialize(
        pages.select(
            "page_id", "url", extract_declared_targets(col("html")).alias("targets")
        )
    )
    links = pages.select(col("url").alias("source"), explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = links.select(
        "source",
        evaluate_once(resolve_url(col("source"), col("target"))).alias("target"),
    )
    links = materialize(
        links.filter(
            (extract_host(col("source")) != "") & (extract_host(col("target")) != "")
        )
    )

    pages = materialize(_with_rulings(pages.select("page_id", "url"), rules))
    linked_urls = _with_rulings(
        links.select(explode(array("source", "target")).alias("url")), rules
    )
    alias_classes = _resolve_alias_rulings(
        pages.drop("page_id").unionByName(linked_urls), _find_address_components(links)
    )

    is_allowed = coalesce("ruling.allows", "inherited.allows", lit(True))
    return salted_join(pages, alias_classes, "address", "left").select(
        "page_id",
        "host",
        "path",
        col("ruling.rule").alias("rule"),
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        "alias_class",
        when(isnull("ruling"), col("inherited.rule")).alias("inherited_rule"),
    )


def _find_address_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each linked ``address``."""
    links = links.select(
        normalize_url(col("source")).alias("src"),
        normalize_url(col("target")).alias("dst"),
    )
    return label_components_by_min_node(materialize(links)).withColumnRenamed(
        "node", "address"
    )


def _resolve_alias_rulings(url_rulings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``alias_class`` and ``inherited`` ruling of each ``address``. Allow takes precedence over block."""
    ruling = when(isnotnull("ruling"), struct("ruling.allows", "ruling.rule"))
    addresses = url_rulings.groupBy("address").agg(F.max(ruling).alias("own"))
    addresses = materialize(addresses.join(components, "address", "left"))
    linked = addresses.filter("component IS NOT NULL")
    unlinked = addresses.filter("component IS NULL")
    alias_classes = linked.groupBy("component").agg(
        F.min("address").alias("alias_class"), F.max("own").alias("inherited")
    )
    unlinked = unlinked.selectExpr(
        "address", "address AS alias_class", "own AS inherited"
    )
    return (
        look_up(linked, alias_classes, "component")
        .select(*unlinked.columns)
        .union(unlinked)
    )


def _build_rule_table(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules, returning ``rule``, ``ending`` (host suffix), ``path_length`` and ``allows``."""
    rules = rules.selectExpr("verdict", "host", "coalesce(path, '/') AS path")
    well_formed = expr(
        "host != '' AND host = lower(host) AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    if malformed := rules.filter(
        ~(col("verdict").isin(ALLOW, BLOCK) & well_formed).eqNullSafe(True)
    ).first():
        raise ValueError(
            f"not a rule: {malformed.verdict} {malformed.host} {malformed.path}"
        )
    keyed_rules = rules.selectExpr(
        "host || path AS rule",
        "host AS ending",
        "length(path) AS path_length",
        "verdict",
    )
    allows = bool_or(col("verdict") == ALLOW).alias("allows")
    return materialize(keyed_rules.groupBy("rule", "ending", "path_length").agg(allows))


def _with_rulings(df: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Replace ``url`` with its ``host``, ``path``, ``address`` and the ``ruling`` of the longest matching rule."""
    url = col("url")
    df = df.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "address": normalize_url(url),
        }
    )
    if not isinstance(rules, DataFrame):
        return df.withColumn("ruling", _match_longest_rule(url, rules)).drop("url")
    df = materialize(df.withColumn("place", concat("host", "path")).drop("url"))
    return salted_join(
        df, _join_longest_rule(df.select("host", "path"), rules), "place", "left"
    ).drop("place")


def _join_longest_rule(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``ruling`` of each ``place`` (host plus path) that has a match in the rule table.

    Each host is first joined to the path lengths of the rules for its suffixes. Its pages then generate one join key
    per suffix and length, which avoids a cross product for hosts with many pages and many rules.
    """
    max_labels = (
        rules.agg(F.max(regexp_count("ending", lit(r"\.")) + 1)).first()[0] or 1
    )
    label_counts_sql = f"sequence(1, least(size(split(host, '[.]')), {max_labels}))"
    hosts = (
        host_paths.select("host")
        .distinct()
        .selectExpr("host", f"explode({label_counts_sql}) AS labels")
    )
    host_suffixes = hosts.selectExpr(
        "host", "substring_index(host, '.', -labels) AS ending"
    )
    prefix_lengths = materialize(
        look_up(
            host_suffixes, rules.select("ending", "path_length").distinct(), "ending"
        )
    )
    candidates = salted_join(host_paths, prefix_lengths, "host").filter(
        "path_length <= length(path)"
    )
    candidates = materialize(
        candidates.selectExpr(
            "host || path AS place", "ending || left(path, path_length) AS rule"
        )
    )
    ruling = struct(F.length("rule").alias("length"), "allows", "rule")
    return materialize(
        salted_join(candidates, rules, "rule")
        .groupBy("place")
        .agg(F.max(ruling).alias("ruling"))
    )


def _match_longest_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest ``rule`` that matches a URL and whether it ``allows`` the URL, or null if none matches.

    Each combination of host suffix and path prefix is looked up, so the cost per URL does not grow with the rule count.
    """
    label_counts = lit(sorted({-1 - rule.host.count(".") for rule in rules})).cast(
        "array<int>"
    )
    path_lengths = lit(sorted({len(rule.path) for rule in rules})).cast("array<int>")
    rule_keys = [rule.host + rule.path for rule in rules]
    allow_keys = [rule.host + rule.path for rule in rules if rule.verdict == ALLOW]

    def build_candidate_keys(parts: Column) -> Column:
        hosts = transform(
            label_counts,
            lambda count: call_function(
                "substring_index", parts["host"], lit("."), count
            ),
        )
        paths = transform(path_lengths, lambda length: left(parts["path"], length))
        return flatten(
            transform(
                hosts, lambda host: transform(paths, lambda path: concat(host, path))
            )
        )

    def build_ruling(rule: Column) -> Column:
        return struct(
            F.length(rule).alias("length"),
            rule.isin(allow_keys).alias("allows"),
            rule.alias("rule"),
        )

    parts = array(
        struct(extract_host(url).alias("host"), extract_path(url).alias("path"))
    )
    matches = F.filter(
        flatten(transform(parts, build_candidate_keys)), lambda key: key.isin(rule_keys)
    )
    return array_max(transform(matches, build_ruling))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip a URL's scheme, default port, fragment and tracking parameters. Return null if it has no host."""
    host = nullif(regexp_replace(extract_host(url), r":(80|443)$", ""), lit(""))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = regexp_replace(array_join(parameters, "&"), "^(?=.)", "?")
    return concat(host, regexp_replace(extract_path(url), "^$", "/"), query)


def extract_declared_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        def get_attribute(name: str) -> Column:
            value = regexp_extract(
                tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
            )
            return btrim(value, lit("\"' \t\r\n"))

        is_canonical = tag.rlike("(?i)^link") & get_attribute("rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & get_attribute("http-equiv").rlike(
            "(?i)^refresh$"
        )
        refresh_url = trim(
            regexp_extract(get_attribute("content"), _REFRESH_TARGET_PATTERN, 1)
        )
        return replace(
            when(is_canonical, get_attribute("href")).when(is_refresh, refresh_url),
            lit("&amp;"),
            lit("&"),
        )

    tags = array_remove(regexp_extract_all(html, lit(_LINK_OR_META_TAG_PATTERN), 1), "")
    return array_distinct(
        F.filter(transform(tags, extract_target), lambda reference: reference != "")
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative ``reference`` against the ``base`` URL."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        child = concat(segments, array(segment))
        return (
            when(segment == "..", parent)
            .when(segment == ".", segments)
            .otherwise(child)
        )

    scheme = substring_index(base, "://", 1)
    ref_path, query_and_fragment = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), lit("/"))
    path = when(ref_path == "", extract_path(base)).when(
        ref_path.startswith("/"), ref_path
    )
    path = regexp_replace(path.otherwise(concat(base_dir, ref_path)), r"/\.\.?$", "$0/")
    path = array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), apply_segment), "/"
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, lit(":"), reference))
        .when(reference.rlike("^(#|$)"), base)
        .otherwise(
            concat(scheme, lit("://"), extract_host(base), path, query_and_fragment)
        )
    )
