"""Input table schemas and the column layouts of input and output files."""

TABLES = {
    "video_snapshots": (
        "video_id string, view_count bigint, like_count bigint, comment_count bigint, video_url string, "
        "view_date string, channel string, file_path string"
    ),
    "videos": (
        "video_id string, channel string, title string, published_at timestamp, duration_seconds bigint, "
        "is_short boolean, thumbnail string, tags array<string>, available boolean"
    ),
    "channels": "channel string, channel_id string, display_name string, handle string",
    "playlist_entries": "video_id string, playlist_id string, playlist_title string, item_position int, channel string",
    "video_comments": (
        "video_id string, comment_id string, parent_id string, author string, text string, like_count bigint, "
        "published_at timestamp, is_reply boolean"
    ),
    "api_responses": (
        "channel string, resource string, request_key string, page_no int, run_at timestamp, body string, error string"
    ),
    "snapshot_files": "file_path string, modified_at timestamp, size_bytes bigint, content string",
    "catalog_documents": "feed string, fetched_at timestamp, body string",
    "ranking_sheets": "sheet_name string, content string",
    "watch_history": (
        "viewer_id bigint, product string, title string, title_url string, subtitle string, watched_at timestamp"
    ),
    "genre_rules": "rule_no bigint, genre string, patterns array<string>",
    "vocabulary": "entry_no bigint, preset string, kind string, term string, replacement string",
    "japanese_comments": "comment_id bigint, video_id string, text string",
    "word_forms": "form_no bigint, surface string, pos string, link_class string, cost int",
    "word_links": "link_no bigint, left_class string, right_class string, cost int",
}

# The table synced from a bucket. ``beaten`` marks a row superseded by the same key in a file whose path sorts later.
SYNCED_TABLE = "snapshots"
SYNCED_SCHEMA = (
    "channel string, video_id string, view_date date, view_count bigint, like_count bigint, comment_count bigint, "
    "video_url string, file_path string, beaten boolean"
)

# Maps each cumulative snapshot counter to the column holding its delta from the previous observation.
DIFF_COLUMN_BY_COUNTER = {
    "view_count": "view_diff",
    "like_count": "like_diff",
    "comment_count": "comment_diff",
}
COUNTERS = tuple(DIFF_COLUMN_BY_COUNTER)
VIEW_COUNTERS = ("view_count",)

# Maps snapshot CSV headers, in file order, to internal column names.
SNAPSHOT_HEADER = {
    "videoId": "video_id",
    "viewCount": "view_count",
    "likeCount": "like_count",
    "commentCount": "comment_count",
    "videoURL": "video_url",
    "view_date": "view_date",
    "channel": "channel",
}
SEVEN_COLUMNS = tuple(SNAPSHOT_HEADER)
SIX_COLUMNS = SEVEN_COLUMNS[:6]
COUNTER_HEADERS = SEVEN_COLUMNS[1:4]

# Maps each video field in a catalog document to its column name and data type.
CATALOG_KEYS = {
    "videoId": ("video_id", "string"),
    "channel": ("channel", "string"),
    "title": ("title", "string"),
    "publishedAt": ("published_at", "timestamp"),
    "durationSec": ("duration_seconds", "bigint"),
    "isShort": ("is_short", "boolean"),
    "thumbnail": ("thumbnail_url", "string"),
    "tags": ("tags", "array<string>"),
    "available": ("available", "boolean"),
}

# Ranking sheet header. Manually created sheets may omit the two view count columns.
SHEET_COLUMNS = (
    "thumbnail_url",
    "videoid",
    "title",
    "publish_date",
    "from_view_date",
    "from_view_count",
    "to_view_date",
    "to_view_count",
    "view_diff",
    "playlist_name",
)
REQUIRED_SHEET_COLUMNS = tuple(
    name for name in SHEET_COLUMNS if name not in ("from_view_count", "to_view_count")
)

# Label for a report's rollup rows, which aggregate all channels or all months.
ALL_LABEL = "(all)"
