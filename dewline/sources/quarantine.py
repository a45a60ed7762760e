"""Write valid readings and quarantine rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dewline.operators.decoding import with_device_id, validate
from dewline.protocol import MEASUREMENTS
from dewline.schemas import ARRIVAL_ORDER
from dewline.storage import write_and_read


def write_validated(messages: DataFrame, path: str) -> DataFrame:
    """Write messages to `path/outcome=valid` or `path/outcome=rejected` and return the full table.

    Valid messages are stored as readings. Rejected messages keep their raw body, with the reason
    in `status`. Both partitions come from a single write, so each body is parsed once and each
    message goes to exactly one partition.
    """
    validated_df = validate(with_device_id(messages)).selectExpr(
        *ARRIVAL_ORDER,
        "device_id",
        "status",
        *(f"if(status = 'valid', {name}, null) as {name}" for name in MEASUREMENTS),
        "if(status = 'valid', null, body) as body",
        "if(status = 'valid', 'valid', 'rejected') as outcome",
    )
    return write_and_read(validated_df, path, "outcome")
