"""Drop re-delivered sales lines from a stream, keeping each sale's first landing.

A re-delivery repeats a sale in every column but ``Loaded_At`` and may come
days or years later, in a later micro-batch or in the same one.  Each batch
keeps, per sale, its earliest landing in the batch, drops sales already seen,
and adds the new ones to the seen sales.  These are stored by month of sale,
and a batch reads only the months it holds sales of; so its work is bound by
event time, and nothing is forgotten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from optcost import schema as S
from optcost.streaming.sales_stream import BATCH_ID
from optcost.streaming.seen import MERGE_EVERY, PERIOD, SeenRows

SALE_KEYS = [c for c in S.SALES_COLUMNS if c != S.LOADED_AT]

#: Period of sales without a time.
NO_DATE = "none"


def _key_match(keys: Sequence[str], prefix: str) -> F.Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(prefix + k))
        cond = c if cond is None else cond & c
    return cond


def first_arrivals(batch: DataFrame, seen: DataFrame | None, keys: Sequence[str], time_col: str) -> DataFrame:
    """Rows of ``batch`` that are the earliest landing of a sale not in ``seen``."""
    cols = batch.columns
    earliest = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(time_col)).alias("_first")
    firsts = batch.groupBy(*keys).agg(earliest).select(*[F.col("_first")[c].alias(c) for c in cols])
    if seen is None:
        return firsts
    prior = seen.select(*[F.col(k).alias("_s_" + k) for k in keys])
    return firsts.join(prior, _key_match(keys, "_s_"), "left_anti")


def start_first_arrival_dedup(
    stream: DataFrame,
    out_root: str,
    state_root: str,
    checkpoint: str,
    keys: Sequence[str] = tuple(SALE_KEYS),
    time_col: str = S.LOADED_AT,
    event_col: str = S.SOLD_AT,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Start the deduplicating query; each batch's new sales go to ``out_root/batch_id=<id>``.

    ``event_col`` is one of ``keys``.  A batch that is run again after a stop
    replaces its own output and its own part of the seen sales, whose parts are
    merged after every ``merge_every`` batches.
    """
    keys = list(keys)
    sold_in = F.coalesce(F.date_format(event_col, "yyyy-MM"), F.lit(NO_DATE))
    seen = SeenRows(stream.sparkSession, state_root, [stream.schema[k] for k in keys], merge_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = seen.before(batch_id)
        if earlier is not None:
            months = [r[0] for r in batch.select(sold_in).distinct().collect()]
            earlier = earlier.where(F.col(PERIOD).isin(months))
        out = f"{out_root.rstrip('/')}/{BATCH_ID}={batch_id}"
        first_arrivals(batch, earlier, keys, time_col).write.mode("overwrite").parquet(out)
        seen.add(batch_id, batch.sparkSession.read.schema(batch.schema).parquet(out).select(*keys, sold_in.alias(PERIOD)))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
