"""Keyword rules and text formatting as column expressions.

Three classifiers read free text, each with its own keywords and precedence:
listing errors (``listing_issue``), queued alert details (``queue_issue_type``)
and digest lines (``digest_class``).  They disagree on purpose and are kept
apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.functions.columns import strip_ws

# Listing-error keywords that mean the host could not be reached.
CONNECTIVITY_KEYWORDS = (
    "ssh", "connection", "timeout", "refused", "closed", "no route", "unreachable",
    "offline", "timed out", "cannot connect", "broken pipe",
)

# Listing-error keywords that mean the mount itself is broken.
MOUNT_ERROR_KEYWORDS = (
    "mount point", "not mounted", "stale", "permission denied", "no such file", "device not",
)

# Fixed descriptions of listing issues.
EMPTY_ERROR_TEXT = "Mount point not found"
BLANK_ERROR_TEXT = "SSH connection timeout - unable to verify mounts"
NESTED_INFO_TEXT = "Nested mount configuration (working as designed)"
CONNECTION_PREFIX = "Connection issue: "
MOUNT_ERROR_PREFIX = "Mount error: "
UNVERIFIED_PREFIX = "Mount verification failed: "


def contains_any(text: Column, words) -> Column:
    """True when ``text`` contains any of ``words``, tested with one regular
    expression so the generated code stays small."""
    return text.rlike("|".join(re.escape(w) for w in words))


def listing_rule(error: Column) -> Column:
    """Number (1-6) of the first listing-error rule that matches.

    1: null or empty text; 2: blank or ``()`` once stripped; 3: the nested
    mount protocol notice; 4: a connectivity keyword; 5: a mount-error
    keyword; 6: anything else.  Rules 2-5 test the lower-cased, stripped text.
    """
    t = F.lower(strip_ws(error))
    return (
        F.when(error.isNull() | (error == ""), F.lit(1))
        .when((t == "") | (t == "()"), F.lit(2))
        .when(t.contains("protocol not supported"), F.lit(3))
        .when(contains_any(t, CONNECTIVITY_KEYWORDS), F.lit(4))
        .when(contains_any(t, MOUNT_ERROR_KEYWORDS), F.lit(5))
        .otherwise(F.lit(6))
    )


# Issue type and severity of each listing-error rule.
RULE_TYPES = {1: "mount_failure", 2: "connectivity", 3: "config_info", 4: "connectivity", 5: "mount_failure", 6: "mount_failure"}
RULE_SEVERITIES = {1: "critical", 2: "warning", 3: "info", 4: "warning", 5: "critical", 6: "critical"}


def _lookup(table: dict, key: Column) -> Column:
    return F.element_at(F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))]), key)


def listing_issue_columns(error: Column, rule: Column) -> list[Column]:
    """issue_type, severity and description of a failed listing, from its
    error text and ``listing_rule`` number.  Rules 4-6 append the first 100
    characters of the original text to their prefix."""
    head = F.substring(error, 1, 100)
    description = (
        F.when(rule == 1, F.lit(EMPTY_ERROR_TEXT))
        .when(rule == 2, F.lit(BLANK_ERROR_TEXT))
        .when(rule == 3, F.lit(NESTED_INFO_TEXT))
        .when(rule == 4, F.concat(F.lit(CONNECTION_PREFIX), head))
        .when(rule == 5, F.concat(F.lit(MOUNT_ERROR_PREFIX), head))
        .otherwise(F.concat(F.lit(UNVERIFIED_PREFIX), head))
    )
    return [
        _lookup(RULE_TYPES, rule).alias("issue_type"),
        _lookup(RULE_SEVERITIES, rule).alias("severity"),
        description.alias("description"),
    ]


def queue_issue_type(details: Column) -> Column:
    """Issue type a queued alert gets from its text: mount, else ssh or
    connect, else general.  Text without a colon is general."""
    t = F.lower(details)
    return (
        F.when(details.isNull() | ~details.contains(":"), F.lit("general"))
        .when(t.contains("mount"), F.lit("mount_failure"))
        .when(t.contains("ssh") | t.contains("connect"), F.lit("connectivity"))
        .otherwise(F.lit("general"))
    )


def queue_workstation(details: Column) -> Column:
    """Host named before the first colon of a queued alert, else ``unknown``."""
    return F.when(details.isNotNull() & details.contains(":"), strip_ws(F.substring_index(details, ":", 1))).otherwise(
        F.lit("unknown")
    )


def digest_class(details_lower: Column) -> Column:
    """Digest class of a queued alert from its lower-cased text."""
    t = details_lower
    return (
        F.when(t.contains("mount") & ~t.contains("ssh") & ~t.contains("connection"), F.lit("mount"))
        .when(t.contains("ssh") | t.contains("connection") | t.contains("timeout"), F.lit("connectivity"))
        .otherwise(F.lit("other"))
    )


def format_duration(seconds: Column) -> Column:
    """Whole seconds as text: ``Ns`` under a minute, ``Mm Ss`` under an hour,
    else ``Hh Mm``; each part truncated."""
    s = seconds.cast("long")
    return (
        F.when(s < 60, F.format_string("%ds", s))
        .when(s < 3600, F.format_string("%dm %ds", F.floor(s / 60), s % 60))
        .otherwise(F.format_string("%dh %dm", F.floor(s / 3600), F.floor((s % 3600) / 60)))
    )
