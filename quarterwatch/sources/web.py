"""Fetching web addresses from the executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# The characters that have a meaning in an address, and so are not escaped.
_RESERVED = "%/:?&=+,;@"
_RESPONSE_SCHEMA = pa.schema(
    {
        "http_status": pa.int32(),
        "body": pa.binary(),
        "fault": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
    }
)


@dataclass(frozen=True)
class WebClient:
    """Publishers ask for a ``user_agent`` that names a contact. ``connections`` limits the load on their site."""

    user_agent: str
    connections: int = 8
    timeout_seconds: float = 120
    opener: Callable = urlopen

    def fetch(self, rows: DataFrame, url: str) -> DataFrame:
        """Add each address's ``http_status`` and binary ``body``, the ``fault`` that ended it, and ``fetched_at``.

        The addresses are fetched whenever the result is computed, so store it before using it twice.
        """

        def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # One row at a time, so that a task never holds more than one body.
                for place, address in enumerate(batch[url].to_pylist()):
                    answered = batch.slice(place, 1)
                    for column, value in zip(
                        _RESPONSE_SCHEMA, (*self._get(address), datetime.now(UTC))
                    ):
                        answered = answered.append_column(
                            column, pa.array([value], column.type)
                        )
                    yield answered

        schema = StructType([*rows.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        return rows.repartition(self.connections, url).mapInArrow(download, schema)

    def _get(self, address: str) -> tuple[int | None, bytes | None, str | None]:
        if not address.startswith(("http://", "https://")):
            return None, None, "Not a web address"
        status = None
        try:
            request = Request(
                quote(address, _RESERVED), headers={"User-Agent": self.user_agent}
            )
            with self.opener(request, timeout=self.timeout_seconds) as response:
                status = response.status
                return status, response.read(), None
        except HTTPError as refusal:
            return refusal.code, None, str(refusal)
        except (OSError, HTTPException, ValueError) as error:
            return status, None, f"{type(error).__name__}: {error}"
