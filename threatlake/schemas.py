"""Explicit schemas for the store and landing tables, so reads skip schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields that a source provides for one item before it is stored.
ITEM_SCHEMA = _struct(
    title=_TEXT,
    url=_TEXT,
    summary=_TEXT,
    published_at=_TEXT,
    external_id=_TEXT,
    raw_json=_TEXT,
    tags=ArrayType(_TEXT),
)

STORE_TABLES = {
    "sources": _struct(id=_ID, name=_TEXT, type=_TEXT, url=_TEXT, added_at=_TIME),
    "tags": _struct(id=_ID, name=_TEXT),
    "observations": _struct(
        id=_ID,
        source_id=_ID,
        external_id=_TEXT,
        title=_TEXT,
        url=_TEXT,
        summary=_TEXT,
        published_at=_TEXT,
        collected_at=_TIME,
        content_hash=_TEXT,
        raw_json=_TEXT,
    ),
    "observation_tags": _struct(observation_id=_ID, tag_id=_ID),
}

# Internal store metadata: a key index that locates each item, and tombstones for permanently withdrawn items.
BOOKKEEPING_TABLES = {
    "observation_keys": _struct(content_hash=_TEXT, id=_ID, collected_date=DateType()),
    "withdrawn": _struct(
        content_hash=_TEXT, id=_ID, collected_date=DateType(), links=_ID
    ),
}

LANDED_TABLES = {
    "watchlist": _struct(pos=_ID, line=_TEXT),
    "collector_runs": _struct(
        run_id=_ID,
        source_name=_TEXT,
        source_type=_TEXT,
        source_url=_TEXT,
        started_at=_TIME,
    ),
    "payloads": _struct(
        payload_id=_ID,
        run_id=_ID,
        source_name=_TEXT,
        request_key=_TEXT,
        status=IntegerType(),
        body=_TEXT,
        fetch_error=_TEXT,
        fetched_at=_TIME,
    ),
    "incoming_records": _struct(
        record_id=_ID,
        run_id=_ID,
        source_name=_TEXT,
        **{field.name: field.dataType for field in ITEM_SCHEMA},
        collected_at=_TIME,
    ),
    "cert_entries": _struct(
        cert_id=_ID,
        issuer_name=_TEXT,
        common_name=_TEXT,
        name_value=_TEXT,
        entry_timestamp=_TIME,
        not_after=_TIME,
    ),
    "pages": _struct(page_id=_ID, url=_TEXT, html=_TEXT),
    "documents": _struct(doc_id=_ID, text=_TEXT, lang=_TEXT),
}

# Optional analyst-maintained tables: entity names and the full article text of news reports.
AUXILIARY_TABLES = {
    "entity_names": _struct(entity_id=_ID, kind=_TEXT, name=_TEXT),
    "report_bodies": _struct(observation_id=_ID, body=_TEXT),
}

TABLES = STORE_TABLES | LANDED_TABLES | AUXILIARY_TABLES
