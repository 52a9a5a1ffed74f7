"""Watermarks for tracking consumer progress."""

from datetime import datetime

from martwright.storage.folders import Folder

# A watermark is a monotonically increasing integer. Zero means nothing has been processed yet.
INITIAL_WATERMARK = 0

TIME_DIGITS = 20


def encode_watermark(batch_time: datetime, delivery_number: int = 0) -> int:
    """Encode a delivery number and batch time as a human-readable integer watermark.

    The digits are concatenated: for example, 7 followed by 20240131230000000000.
    """
    return delivery_number * 10**TIME_DIGITS + int(
        f"{batch_time.year}{batch_time:%m%d%H%M%S%f}"
    )


def decode_delivery_number(watermark: int) -> int:
    """Return the delivery number encoded in a watermark."""
    return watermark // 10**TIME_DIGITS


def decode_batch_time(watermark: int) -> datetime | None:
    """Return the batch time encoded in a watermark, or None for the initial watermark."""
    digits = f"{watermark:0{TIME_DIGITS}d}"[-TIME_DIGITS:]
    return (
        None
        if watermark == INITIAL_WATERMARK
        else datetime.strptime(digits, "%Y%m%d%H%M%S%f")
    )


class WatermarkStore:
    """Persists a monotonically increasing watermark."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own_mark: int | None = None

    def position(self) -> int:
        """Return the highest recorded watermark."""
        return self._folder.highest_number()

    def advance(self, watermark: int) -> None:
        """Record `watermark` if it is higher, replacing this instance's previous marker file."""
        if watermark > self.position():
            self._folder.record_number(watermark)
            if self._own_mark:
                self._folder.remove(str(self._own_mark))
            self._own_mark = watermark
