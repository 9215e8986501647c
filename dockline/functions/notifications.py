"""Column functions over object-store notifications.

A notification's ``data`` is standard base64 of a UTF-8 JSON object that
names the ``bucket`` and the object ``name``.  Every step is total: empty data,
bad base64, bad UTF-8 or a non-object payload give nulls, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockline import schemas
from dockline.functions import payloads

# Marker of data files in object names: a case-sensitive substring.
DATA_FILE_MARKER = "parquet"

# URI scheme of the object store the notifications come from.
OBJECT_STORE_SCHEME = "gs://"


def decode_notification(data: Column) -> Column:
    """Struct ``{bucket, name}`` decoded from base64, then UTF-8, then JSON."""
    raw = F.try_to_binary(data, F.lit("base64"))
    text = F.try_validate_utf8(raw.cast("string"))
    return payloads.parse_object(text, schemas.NOTIFICATION_OBJECT)


def is_data_file(name: Column, marker: str = DATA_FILE_MARKER) -> Column:
    """True when the object name contains the marker, compared case-sensitively."""
    return name.contains(marker)


def object_uri(bucket: Column, name: Column, scheme: str = OBJECT_STORE_SCHEME) -> Column:
    """``scheme + bucket + '/' + name``, with no escaping."""
    return F.concat(F.lit(scheme), bucket, F.lit("/"), name)
