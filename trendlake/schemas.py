"""Column lists, keys and input schemas shared by all jobs."""

# Regions to ingest, in processing order.
REGIONS = ["US", "GB", "CA", "DE", "FR", "IN", "JP", "KR", "MX", "RU"]

# Chart file columns, in their default order.
CHART_FIELDS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
]

# A chart file is rejected if any of these columns is missing.
REQUIRED_FIELDS = [
    "video_id",
    "title",
    "channel_title",
    "category_id",
    "views",
    "likes",
]

COUNT_FIELDS = ["views", "likes", "dislikes", "comment_count"]
FLAG_FIELDS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]
LANDED_FIELDS = [*CHART_FIELDS, "region", "ingestion_date"]

ENTRY_KEY = ["video_id", "trending_date", "region"]
CHART_KEY = ["region", "trending_date"]
CHANNEL_KEY = ["region", "channel_title"]
CATEGORY_KEY = ["region", "category_id"]
FACT_PARTITIONS = ["year", "month", "region"]
MONTH_PARTITIONS = ["year", "month"]

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

INPUT_SCHEMAS = {
    "staged_files": "file_id bigint, run_at timestamp, file_name string, content binary",
    "file_events": """
        message_id bigint, sent_at timestamp,
        records array<struct<s3: struct<
            bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>""",
    "landed_videos": ", ".join(f"{name} string" for name in LANDED_FIELDS),
    "landed_categories": "doc_id bigint, object_key string, ingestion_date date, body string",
    "chart_entries": """
        video_id string, trending_date date, region string, title string, channel_title string,
        category_id bigint, published_at timestamp, tags_array array<string>,
        views bigint, likes bigint, dislikes bigint, comment_count bigint,
        comments_disabled boolean, ratings_disabled boolean, video_error_or_removed boolean,
        description string, processed_at timestamp""",
    "region_categories": """
        category_id bigint, region string, category_title string, is_assignable boolean,
        processed_at timestamp""",
}
