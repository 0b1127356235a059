"""Point-in-time store status, derived from the admin requests received up to each timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tillbook.directory.requests import CREATE_STORE, SET_STATUS, asks_to
from tillbook.operators.as_of import as_of
from tillbook.operators.frames import join_summary
from tillbook.operators.ordering import (
    with_ordered_columns,
    previous_non_null,
    running_max,
    running_min,
)
from tillbook.session import stage


def status_changes(stores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a row per `changed_at` at which valid `requests` created a store or changed `active`.

    Requests take effect on arrival but are applied in id order, and may arrive out of order. Among
    those received so far, the status update with the highest id determines the status, provided
    the store existed before that update. A scan in time order therefore only needs that update and
    the lowest id of a create request. `request_id` identifies the request that determined the
    status, and `is_new` marks the row where the store was created.
    """
    status_update = when(asks_to(SET_STATUS), struct("request_id", "active"))
    create_request_id = when(asks_to(CREATE_STORE), col("request_id"))
    events = (
        requests.filter(asks_to(CREATE_STORE, SET_STATUS))
        .groupBy("tenant_id", col("received_at").alias("changed_at"))
        .agg(
            F.max(status_update).alias("switch"),
            F.min(create_request_id).alias("sign_up"),
        )
    )
    initial_statuses = stores.select("tenant_id", struct("active").alias("stored"))
    cumulative_events = with_ordered_columns(
        stage(events.join(initial_statuses, "tenant_id", "left")),
        ["tenant_id"],
        ["changed_at"],
        last_switch=running_max("switch"),
        signed_up=running_min("sign_up"),
    )
    effective_state = expr(
        """CASE WHEN stored IS NOT NULL OR last_switch.request_id > signed_up THEN last_switch
                WHEN signed_up IS NOT NULL THEN struct(signed_up AS request_id, true AS active)
           END"""
    )
    states = stage(
        cumulative_events.withColumn("state", effective_state).filter(
            "state IS NOT NULL"
        )
    )
    status = struct("state.active")
    previous_status = coalesce("before", "stored")
    return (
        with_ordered_columns(
            states, ["tenant_id"], ["changed_at"], before=previous_non_null(status)
        )
        .filter(~previous_status.eqNullSafe(status))
        .select(
            "tenant_id",
            "changed_at",
            "state.*",
            previous_status.isNull().alias("is_new"),
        )
    )


def with_sender_status(
    batches: DataFrame, stores: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add `is_known` and `active` columns for each request's store, as of its `received_at`.

    `stores` is the snapshot from before any of `changes`, the output of `status_changes`.
    """
    status = struct("changed_at", "active").alias("_status")
    versions = changes.select(
        "tenant_id", col("changed_at").alias("received_at"), status
    )
    batches_with_status = as_of(
        batches, versions, ["tenant_id"], "received_at", "_status"
    )
    initial_statuses = stores.select("tenant_id", struct("active").alias("_stored"))
    return join_summary(
        batches_with_status, initial_statuses, ["tenant_id"], "left"
    ).select(
        *batches.columns,
        expr("_status IS NOT NULL OR _stored IS NOT NULL").alias("is_known"),
        expr("if(_status IS NULL, _stored.active, _status.active)").alias("active"),
    )
