"""The consumer of the write-back topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelbridge.sources.channels import Subscription
from reelbridge.sources.scratch import cached
from reelbridge.sources.tables import Table
from reelbridge.sources.versioned import MicroBatch
from reelbridge.streaming.runner import start_foreach_batch
from reelbridge.writeback.collection import Collection
from reelbridge.writeback.messages import decode_insights, latest_patch


def apply_patches(
    subscription: Subscription,
    collection: Collection,
    rejects: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Set `numLoc` on every document matching a message's title; invalid messages go to `rejects`."""

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with cached(decode_insights(messages)) as decoded:
            rejected = decoded.where("status != 'ok'").selectExpr(
                *messages.columns, "status AS reason"
            )
            rejects.append(rejected, batch.token, create=True)
            collection.apply_patches(
                decoded.where("status = 'ok'").groupBy("title").agg(latest_patch()),
                batch,
            )

    return start_foreach_batch(subscription.stream(), checkpoint, process_batch, every)
