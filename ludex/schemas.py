"""Declared schemas of landed bodies, documents and tables (Spark DDL).

Uncertain scalars that arrive with mixed JSON types are read as text and
converted with ``try_cast``; nested content that must be kept verbatim
(``content_descriptors``) is read as raw JSON text.
"""

from __future__ import annotations

# Body of one landed page of the public application list.
APP_LIST_BODY = "struct<applist:struct<apps:array<string>>>"
APP_LIST_ENTRY = "struct<appid:bigint,name:string>"

# Landed detail responses and statistics responses.
DETAIL_RESPONSES = (
    "response_id bigint, appid bigint, attempt int, http_status int, "
    "requested_at timestamp, landed_at timestamp, body string"
)
STATS_RESPONSES = "response_id bigint, steam_appid bigint, http_status int, fetched_at timestamp, body string"

# The fifteen document fields later steps use, in document order.
GAME_FIELDS = [
    "steam_appid",
    "type",
    "name",
    "about_the_game",
    "is_free",
    "supported_languages",
    "developers",
    "publishers",
    "price_overview",
    "categories",
    "genres",
    "recommendations",
    "release_date",
    "ratings",
    "content_descriptors",
]

PRICE_OVERVIEW = "struct<currency:string,discount_percent:bigint,initial:bigint,final:bigint>"
CATEGORIES = "array<struct<id:bigint,description:string>>"
GENRES = "array<struct<id:string,description:string>>"
RECOMMENDATIONS = "struct<total:bigint>"
RELEASE_DATE = "struct<coming_soon:boolean,date:string>"
RATINGS = "struct<esrb:struct<rating:string,descriptors:string>,pegi:struct<rating:string>>"
PARSED_LANGUAGES = "struct<full_audio_languages:array<string>,interface_languages:array<string>>"

GAME_DOCUMENT = (
    "struct<steam_appid:bigint,type:string,name:string,about_the_game:string,is_free:boolean,"
    "supported_languages:string,developers:array<string>,publishers:array<string>,"
    f"price_overview:{PRICE_OVERVIEW},categories:{CATEGORIES},genres:{GENRES},"
    f"recommendations:{RECOMMENDATIONS},release_date:{RELEASE_DATE},ratings:{RATINGS},"
    "content_descriptors:string>"
)

# Cleaned document: supported_languages replaced by its two parsed lists.
CLEAN_DOCUMENT_COLUMNS = (
    "appid bigint, steam_appid bigint, type string, name string, about_the_game string, is_free boolean, "
    f"supported_languages {PARSED_LANGUAGES}, developers array<string>, publishers array<string>, "
    f"price_overview {PRICE_OVERVIEW}, categories {CATEGORIES}, genres {GENRES}, "
    f"recommendations {RECOMMENDATIONS}, release_date {RELEASE_DATE}, ratings {RATINGS}, "
    "content_descriptors string"
)

# Loaded collection rows: a cleaned document plus its arrival number.
COLLECTION_COLUMNS = CLEAN_DOCUMENT_COLUMNS + ", landed_at timestamp, ingest_seq bigint, chunk bigint"

DETAIL_LEDGER = "appid bigint, name string, status string"
STATS_ROWS = (
    "steam_appid bigint, positive bigint, negative bigint, owners string, median_forever bigint, "
    "median_2weeks bigint, ccu bigint, tags map<string,bigint>"
)
