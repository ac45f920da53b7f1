"""Literal values of the curation project, kept together as defaults.

Every operator takes these as parameters so another project can use other
markers, folder names or statuses.  The values are data, not code.
"""

# Registry status meaning "every list of this municipality is normalised".
STATUS_COMPLETE = "全部あり"

# File-name marker of items someone asked to delete.
DELETION_MARKER = "削除希望"

# Notes that excuse a row with bad coordinates: "removed" and "unknown".
EXCUSING_NOTES = ("削除", "不明")

# Note written when the two geocoders disagree: "coordinates are suspicious".
SUSPICIOUS_NOTE = "緯度経度は怪しい"

# Distance from which two geocoder answers count as disagreeing, in metres.
SUSPICIOUS_DISTANCE_M = 200.0

# Mean Earth radius used by the great-circle distance, in metres.
EARTH_RADIUS_M = 6_371_000.0

# Wrapper folder "no candidates" that adds a level to the folder layout.
WRAPPER_FOLDER = "立候補者なし"

# Update subfolders whose files are hoisted when publishing, in priority order.
UPDATE_FOLDERS = ("2025参院選後", "2025参議院選挙後")

# Default names of the source and destination tree roots.
SOURCE_ROOT_NAME = "投票所データ"
DEST_ROOT_NAME = "投票所データ2026"

# Drive MIME types that tell folders and shortcuts from files.
FOLDER_MIME = "application/vnd.google-apps.folder"
SHORTCUT_MIME = "application/vnd.google-apps.shortcut"

# Columns every site list must carry, in their canonical order, and the
# optional trailing note column.
BASE_COLUMNS = ("prefecture", "city", "number", "address", "name", "lat", "long")
NOTE_COLUMN = "note"
SITE_COLUMNS = BASE_COLUMNS + (NOTE_COLUMN,)

# File-name pieces of a municipality's lists: base, append, final, update.
BASE_SUFFIX = "_normalized.csv"
APPEND_INFIX = "_normalized_"
APPEND_SUFFIX = "append.csv"
FINAL_SUFFIX = "_normalized_final.csv"
FINAL_UPD_SUFFIX = "_normalized_final_upd.csv"

# Misspelt base-file suffixes accepted as stand-ins, in priority order.
MISSPELT_BASE_SUFFIXES = ("_normarized.csv", "_nomalized.csv")

# Tokyo's 23 special-ward names, which are not wards of a designated city.
TOKYO_SPECIAL_WARDS = (
    "千代田区", "中央区", "港区", "新宿区", "文京区", "台東区", "墨田区", "江東区",
    "品川区", "目黒区", "大田区", "世田谷区", "渋谷区", "中野区", "杉並区", "豊島区",
    "北区", "荒川区", "板橋区", "練馬区", "足立区", "葛飾区", "江戸川区",
)

# Separators of compound polling-place numbers such as "3-1", by priority.
NUMBER_SEPARATORS = ("-", "_", ":", ".", "/", "\\", "|", "~", "+", "=", " ")

# Offset of Japan Standard Time, in which run cutoffs are given.
JST_OFFSET = "+09:00"

# Severities of findings.
ERROR, WARNING, INFO = "ERROR", "WARNING", "INFO"
