"""Raw-to-curated transformations: filter invalid rows, deduplicate by key, drop orphan rows and cast types."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame

from siftwell.functions.parsing import as_text
from siftwell.functions.sql import aliased_columns, quote
from siftwell.model import LOAD_ORDER, Suite, Table
from siftwell.operators.frames import union_all, union_labelled
from siftwell.operators.joins import (
    KeySample,
    fits_broadcast,
    lookup,
    prefilter_by_keys,
)
from siftwell.operators.ordered import first_per_key
from siftwell.operators.row_rules import valid_rows
from siftwell.operators.sieve import (
    Sieve,
    sieve_of_keys,
    sieve_of_repeats,
    sift,
    with_caught,
)
from siftwell.rules import ForeignKey
from siftwell.session import run_in_parallel, materialize


def deduplicate_keep_first(rows: DataFrame, table: Table) -> DataFrame:
    """Return the earliest-loaded row for each business key."""
    return first_per_key(rows, [table.key], LOAD_ORDER)


def cast_columns(rows: DataFrame, table: Table, *keep: str) -> DataFrame:
    """Cast source columns to their curated types and append the ``keep`` expressions. Failed casts become null."""
    return rows.selectExpr(
        *[f"{field.parsed} AS {quote(field.name)}" for field in table.fields], *keep
    )


def cast_valid_rows(rows: DataFrame, table: Table, *keep: str) -> DataFrame:
    """Cast like ``cast_columns``, assuming the rows have already passed validation."""
    return rows.selectExpr(
        *[f"{table.parsed_when_valid(f)} AS {quote(f.name)}" for f in table.fields],
        *keep,
    )


def text_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Convert curated columns back to strings; the inverse of ``cast_columns``."""
    return rows.selectExpr(
        *[f"{as_text(quote(f.name), f.type)} AS {quote(f.name)}" for f in table.fields]
    )


def parent_keys(parent_df: DataFrame, fk: ForeignKey, *keep: str) -> DataFrame:
    """Select the parent key columns aliased to the child's column names, followed by the ``keep`` expressions."""
    column_pairs = zip(fk.parent_columns, fk.columns, strict=True)
    return parent_df.selectExpr(
        *[
            f"{quote(parent_col)} AS {quote(child_col)}"
            for parent_col, child_col in column_pairs
        ],
        *keep,
    )


def sample_foreign_keys(rows: DataFrame, links: Sequence[ForeignKey]) -> KeySample:
    """Build a single key sample to reuse across all parent joins."""
    return KeySample(rows, [fk.columns for fk in links])


def filter_orphan_rows(
    rows: DataFrame,
    links: Sequence[ForeignKey],
    parents: Mapping[str, DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Drop rows with any unmatched foreign key. Null keys never match, and duplicate parents cause no fan-out."""
    sample = sample_foreign_keys(rows if sample_from is None else sample_from, links)
    for fk in links:
        rows = lookup(
            rows, parent_keys(parents[fk.parent], fk), fk.columns, "left_semi", sample
        )
    return rows


def with_parents_found(
    rows: DataFrame,
    links: Sequence[ForeignKey],
    parents: Mapping[str, DataFrame],
    sample_from: DataFrame,
    missing: Sequence[Sieve] = (),
) -> DataFrame:
    """Add a ``has_parents`` flag indicating whether ``filter_orphan_rows`` would keep the row.

    ``missing`` optionally provides, per foreign key, a ``Sieve`` filter containing every orphan key in ``rows``. A
    large parent table is then reduced to the filter's false positives, which are usually few enough to broadcast.
    """
    flagged_df = rows.selectExpr("*", "true AS has_parents")
    sample = sample_foreign_keys(sample_from, links)
    for fk, orphan_filter in zip_longest(links, missing):
        keys_df = parent_keys(parents[fk.parent], fk, "true AS _found")
        # Key types must match, because equal numbers of different types hash differently.
        if (
            orphan_filter
            and not fits_broadcast(keys_df)
            and set(keys_df.drop("_found").dtypes) <= set(rows.dtypes)
        ):
            keys_df = materialize(sift(keys_df, [orphan_filter])[0].distinct())
            flagged_df = with_caught(flagged_df, [orphan_filter])
            has_parent = "NOT _caught OR _found IS NOT NULL"
        else:
            keys_df = prefilter_by_keys(keys_df, sample_from, fk.columns[0]).distinct()
            has_parent = "_found IS NOT NULL"
        flagged_df = lookup(flagged_df, keys_df, fk.columns, "left", sample).selectExpr(
            *map(quote, rows.columns), f"has_parents AND ({has_parent}) AS has_parents"
        )
    return flagged_df


def split_suspect_rows(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame, list[Sieve]]:
    """Return the first valid row per key, split into suspect and clean rows, plus an orphan filter per foreign key.

    Suspect rows may have had duplicates or be orphans; clean rows are guaranteed to be unique and have parents. Only
    keys are shuffled to make the split, and only duplicate candidates are shuffled afterwards.
    """

    def build_orphan_filter(fk: ForeignKey) -> Sieve:
        child_keys_df = rows.selectExpr(*map(quote, fk.columns)).distinct()
        parent_keys_df = parent_keys(
            parents[fk.parent], fk, "true AS _found"
        ).distinct()
        return sieve_of_keys(
            child_keys_df.join(parent_keys_df, list(fk.columns), "left").filter(
                "_found IS NULL"
            ),
            fk.columns,
        )

    orphan_tasks = [partial(build_orphan_filter, fk) for fk in table.foreign_keys]
    duplicate_filter, *orphan_filters = run_in_parallel(
        rows.sparkSession, [partial(sieve_of_repeats, rows, [table.key]), *orphan_tasks]
    )
    duplicate_candidates_df, unique_df = sift(rows, [duplicate_filter])
    orphan_candidates_df, clean_df = sift(unique_df, orphan_filters)
    suspect_df = union_all(
        [
            deduplicate_keep_first(valid_rows(duplicate_candidates_df, table), table),
            valid_rows(orphan_candidates_df, table),
        ]
    )
    return suspect_df, valid_rows(clean_df, table), orphan_filters


class Curation:
    """Curation stages for a raw layer, each exposed as a lazily evaluated DataFrame.

    Stage order matters. If a key's first row is invalid, the next valid one is kept. If its first valid row is an
    orphan, the key is dropped entirely. Dropping a parent row cascades to its children.
    """

    def __init__(self, suite: Suite, raw: Mapping[str, DataFrame]):
        self.suite = suite
        self.raw = raw
        self._valid: dict[str, DataFrame] = {}
        self._samples: dict[str, KeySample] = {}

    def valid(self, name: str) -> DataFrame:
        """Return the raw rows that pass validation."""
        if name not in self._valid:
            self._valid[name] = valid_rows(self.raw[name], self.suite[name])
        return self._valid[name]

    def deduplicated(self, name: str) -> DataFrame:
        """Return the first valid raw row for each business key."""
        return deduplicate_keep_first(self.valid(name), self.suite[name])

    def kept(
        self, name: str, parent_columns: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Return the raw rows that remain after validation, deduplication and orphan filtering.

        ``parent_columns`` maps parent tables to curated columns to add. They come from the same join that filters
        orphans, so the foreign key must reference that parent's business key.
        """
        df = self.deduplicated(name)
        foreign_keys = self.suite[name].foreign_keys
        sample = self._samples.setdefault(
            name, sample_foreign_keys(self.raw[name], foreign_keys)
        )
        for fk in foreign_keys:
            if extra_columns := (parent_columns or {}).get(fk.parent):
                parent_df = parent_keys(
                    self.curated(fk.parent), fk, *map(quote, extra_columns)
                )
                df = lookup(df, parent_df, fk.columns, sample_from=sample)
            else:
                df = lookup(
                    df,
                    parent_keys(self._parent_rows(fk), fk),
                    fk.columns,
                    "left_semi",
                    sample,
                )
        return df

    def curated(self, name: str) -> DataFrame:
        """Return the curated table."""
        return cast_valid_rows(self.kept(name), self.suite[name])

    def layer(self) -> dict[str, DataFrame]:
        """Return all curated tables, keyed by name."""
        return {table.name: self.curated(table.name) for table in self.suite.tables}

    def _parent_rows(self, fk: ForeignKey) -> DataFrame:
        # Deduplication preserves every business key, so skip its shuffle when the parent has no foreign keys.
        parent = self.suite[fk.parent]
        if fk.parent_columns == (parent.key,) and not parent.foreign_keys:
            return self.valid(parent.name)
        return self.kept(parent.name)


def curation_funnel(curation: Curation, curated: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count after every curation stage, taking the final count from ``curated``."""
    stage_counts = {}
    for table in curation.suite.tables:
        key_counts_df = curation.valid(table.name).groupBy(table.key).count()
        stage_counts[table.name] = union_all(
            [
                curation.raw[table.name].selectExpr("count(*) AS raw_rows"),
                key_counts_df.selectExpr("`count` AS valid_rows", "1L AS deduped_rows"),
                curated[table.name].selectExpr("1L AS curated_rows"),
            ]
        )
    sum_exprs = {
        column: f"coalesce(sum({column}), 0)"
        for column in ("raw_rows", "valid_rows", "deduped_rows", "curated_rows")
    }
    totals_df = (
        union_labelled(stage_counts)
        .groupBy("table_name")
        .agg(*aliased_columns(**sum_exprs))
    )
    return totals_df.selectExpr("*", "raw_rows - curated_rows AS dropped_rows")
