"""Change detection and upserts of a staged batch into a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

# Conditions under which a staged row replaces the stored row with the same id.
ALWAYS_REPLACE = "true"
VERSION_DIFFERS = "staged.updated_datetime <> stored.updated_datetime"
VERSION_IS_NEWER = "staged.updated_datetime > stored.updated_datetime"

IS_CHANGE = "load_action IN ('inserted', 'replaced')"


def classify_staged_rows(
    stored: DataFrame, staged: DataFrame, replace_condition: str
) -> DataFrame:
    """Label each staged row with a ``load_action``: 'inserted', 'replaced' or 'unchanged'.

    ``replace_condition`` is a SQL predicate over the aliases ``staged`` and ``stored``. Only the
    stored columns it needs are read, and the table is first filtered to the staged ids, so no
    shuffle is needed if the batch is small enough to broadcast.
    """
    existing_rows = stored.join(staged.select("id"), "id", "left_semi")
    action_sql = f"""CASE WHEN stored.id IS NULL THEN 'inserted'
                      WHEN {replace_condition} THEN 'replaced' ELSE 'unchanged' END"""
    return (
        staged.alias("staged")
        .join(existing_rows.alias("stored"), expr("staged.id = stored.id"), "left")
        .selectExpr("staged.*", f"{action_sql} AS load_action")
    )


def get_changed_rows(
    stored: DataFrame, staged: DataFrame, replace_condition: str
) -> DataFrame:
    """Return the rows that :func:`classify_staged_rows` labels 'inserted' or 'replaced'."""
    return classify_staged_rows(stored, staged, replace_condition).filter(IS_CHANGE)


def apply_upsert(stored: DataFrame, classified_rows: DataFrame) -> DataFrame:
    """Return the table after upserting the output of :func:`classify_staged_rows`.

    Each row has its ``load_action``, which is 'untouched' for rows that are not in the batch.
    """
    retained_rows = (
        stored.join(classified_rows.select("id", "load_action"), "id", "left")
        .fillna({"load_action": "untouched"})
        .filter(f"NOT {IS_CHANGE}")
    )
    return (
        classified_rows.filter(IS_CHANGE)
        .select(*stored.columns, "load_action")
        .unionByName(retained_rows)
    )


def find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*key_cols).agg(count("*").alias("row_count")).filter("row_count > 1")
    )
