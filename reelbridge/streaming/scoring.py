"""Score prediction requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelbridge.ratings.registry import ModelRegistry
from reelbridge.ratings.requests import REQUEST_FEATURES, decode_requests
from reelbridge.sources.channels import Landing
from reelbridge.sources.storage import Location
from reelbridge.sources.versioned import MicroBatch, VersionedTable, partition_by_day
from reelbridge.streaming.runner import start_foreach_batch

_RESPONSES_SCHEMA = (
    "request_id bigint, requested_at timestamp, status string, cast_member string, director string, "
    "location string, prediction double, model_version int"
)


def serve_predictions(
    requests: Landing,
    registry: ModelRegistry,
    model_name: str,
    responses: VersionedTable,
    checkpoint: str,
    follow_live_version: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append one response per request: a prediction, or the status `invalid`.

    The live model version is pinned on first start and reused across restarts. With
    `follow_live_version`, each micro-batch uses the current live version instead.
    """
    registry.load(model_name)
    responses.ensure(_RESPONSES_SCHEMA, partition_by_day("requested_at"))
    version_file = Location(requests.spark, f"{checkpoint}/model_version")
    if not version_file.exists():
        version_file.create_text(str(registry.latest(model_name)))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        version = (
            registry.latest(model_name)
            if follow_live_version
            else int(version_file.read_text())
        )
        scored = registry.load(model_name, version).predict(
            decode_requests(responses.unseen(batch_df, "request_id"))
        )
        new_responses = scored.selectExpr(
            "request_id",
            "requested_at",
            "if(reason IS NULL, 'ok', 'invalid') AS status",
            *REQUEST_FEATURES,
            "if(reason IS NULL, prediction, NULL) AS prediction",
            f"{version} AS model_version",
        )
        responses.write(new_responses, batch=batch)

    return start_foreach_batch(requests.stream(), checkpoint, process_batch, every)
