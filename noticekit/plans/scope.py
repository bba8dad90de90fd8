"""Library scope of a feed: configured names or unit ids, expanded to descendants."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from noticekit import params
from noticekit.operators import orgs as O
from noticekit.session import shared_root
from noticekit.sources.snapshot import LibrarySnapshot


def closure(snap: LibrarySnapshot) -> DataFrame:
    """The org closure of the snapshot, computed once per snapshot object.

    The tree is a small dimension; its closure is checkpointed to the shared folder so
    every job that scopes or rolls up reads a few hundred rows instead of re-running the
    recursive query.
    """
    shared_root(snap.spark)
    return snap.derived("org_closure", lambda: O.org_closure(snap.spark, snap.org_unit).checkpoint())


def scope_units(snap: LibrarySnapshot, names: str | None = None,
                unit_ids: Sequence[int] | None = None) -> DataFrame:
    """Ids of the units in scope: each matched unit and all its descendants.

    ``names`` is the configured comma-separated list of short names (white space removed,
    case ignored, unknown names ignored). ``unit_ids`` selects units directly. With
    neither, the scope is the default units' short names. No match at all is an error.
    """
    org = snap.org_unit
    if names is not None:
        matched = O.units_named(org, O.parse_scope_names(names))
        label = names
    elif unit_ids is not None:
        matched = org.where(org["id"].isin(*list(unit_ids)))
        label = str(list(unit_ids))
    else:
        matched = O.units_named_like(org, params.DEFAULT_SCOPE_UNITS, broadcast=snap.org_small)
        label = f"short names of units {params.DEFAULT_SCOPE_UNITS}"
    O.require_match(matched, label)
    return O.with_descendants(closure(snap), matched, broadcast=snap.org_small)
