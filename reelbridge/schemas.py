"""Explicit dataset schemas, so that no job relies on schema inference."""

from typing import NamedTuple


class Field(NamedTuple):
    """A flattened column, its dotted path in the source document, and its SQL type."""

    column: str
    path: str
    type: str


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format fields as a DDL schema string."""
    return ", ".join(f"{field.column} {field.type}" for field in fields)


MOVIE_ID = Field("movie_id", "_id.$oid", "string")
INSIGHT_MOVIE_ID = Field("movie_id", "movie_id", "string")
TITLE = Field("title", "title", "string")
PLOT = Field("plot", "plot", "string")
YEAR = Field("year", "year", "bigint")
LEAD_ACTOR = Field("lead_actor", "cast[0]", "string")
IMDB_RATING = Field("imdb_rating", "imdb.rating", "double")
NUM_LOC = Field("numLoc", "numLoc", "double")

MOVIE_FIELDS = (MOVIE_ID, TITLE, LEAD_ACTOR, YEAR, PLOT)
MOVIE_COLUMNS = tuple(field.column for field in MOVIE_FIELDS)
INSIGHT_COLUMNS = ("movie_id", "title", "numLoc", "plot")

# The document arrays that are exploded, and the output column for each.
ARRAY_FIELDS = (
    Field("cast_member", "cast", "string"),
    Field("director", "directors", "string"),
    Field("genre", "genres", "string"),
    Field("language", "languages", "string"),
    Field("country", "countries", "string"),
)

# The scalar document fields of the feature table, in export order.
DETAIL_FIELDS = (
    Field("rated", "rated", "string"),
    YEAR,
    Field("runtime", "runtime", "bigint"),
    IMDB_RATING,
    Field("imdb_votes", "imdb.votes", "bigint"),
    Field("awards_wins", "awards.wins", "bigint"),
    Field("awards_nominations", "awards.nominations", "bigint"),
    Field("tomatoes_fresh", "tomatoes.fresh", "bigint"),
    Field("tomatoes_rotten", "tomatoes.rotten", "bigint"),
    Field("tomatoes_viewer_rating", "tomatoes.viewer.rating", "double"),
    Field("tomatoes_viewer_numreviews", "tomatoes.viewer.numReviews", "bigint"),
    Field("tomatoes_viewer_meter", "tomatoes.viewer.meter", "bigint"),
    Field("tomatoes_critic_rating", "tomatoes.critic.rating", "double"),
    Field("tomatoes_critic_numreviews", "tomatoes.critic.numReviews", "bigint"),
    Field("tomatoes_critic_meter", "tomatoes.critic.meter", "bigint"),
)

FEATURE_FIELDS = (TITLE, *ARRAY_FIELDS, *DETAIL_FIELDS)

MOVIES_SCHEMA = to_ddl(MOVIE_FIELDS)
FEATURES_SCHEMA = to_ddl(FEATURE_FIELDS)
DUMP_RECORDS_SCHEMA = "doc_no bigint, doc string"
CHANGE_EVENTS_SCHEMA = (
    "seq bigint, operation_type string, doc_key string, cluster_time timestamp, landed_at timestamp, "
    "full_document string, update_description struct<updated_fields: string, removed_fields: array<string>>"
)
MOVIE_MESSAGES_SCHEMA = "message_id bigint, publish_time timestamp, payload string"
INSIGHT_MESSAGES_SCHEMA = "message_id bigint, publish_time timestamp, payload binary"
FILM_LOCATIONS_SCHEMA = "title string, release_year bigint, locations string, fun_facts string, production_company string"
STORED_INSIGHTS_SCHEMA = "movie_id string, title string, numloc bigint, plot string"
EXPORT_RECORDS_SCHEMA = "record_no bigint, csv_text string"
PREDICT_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, body string"

# The datasets in a data directory, each stored as `<name>.parquet`.
DATASETS = {
    "movie_docs": DUMP_RECORDS_SCHEMA,
    "change_events": CHANGE_EVENTS_SCHEMA,
    "movie_messages": MOVIE_MESSAGES_SCHEMA,
    "warehouse_movies": MOVIES_SCHEMA,
    "film_locations": FILM_LOCATIONS_SCHEMA,
    "stored_insights": STORED_INSIGHTS_SCHEMA,
    "insight_messages": INSIGHT_MESSAGES_SCHEMA,
    "export_records": EXPORT_RECORDS_SCHEMA,
    "movies_full": FEATURES_SCHEMA,
    "predict_requests": PREDICT_REQUESTS_SCHEMA,
}

# The datasets that hold JSON or CSV text, which costs far more to parse than to read.
TEXT_DATASETS = frozenset(
    {
        "movie_docs",
        "change_events",
        "movie_messages",
        "insight_messages",
        "export_records",
        "predict_requests",
    }
)
