"""Output configuration for a resampling stream."""

from __future__ import annotations

from dataclasses import dataclass

from evenstep.settings import WATERMARK_DELAY_MS, WINDOW_MS

# Sentinel boundary that is earlier than any timestamp.
MIN_TIMESTAMP_MS = -(2**62)


@dataclass(frozen=True)
class Policy:
    """Controls when windows are emitted and how late points and idle series are handled.

    :param strict: emit a window once the watermark reaches its end, and drop late points; the
        output then matches batch resampling of the retained points. Otherwise, a window is finalized
        once the watermark reaches its start, and late points can still forward-fill later windows.
    :param max_idle_ms: maximum duration to forward-fill a point before evicting its series.
    :param emit_every_ms: emit only complete intervals of this length, a multiple of ``size_ms``.
    :param wall_clock_timeout_ms: processing-time timeout after which a series with no new points
        emits, instead of emitting whenever the watermark advances.
    """

    size_ms: int = WINDOW_MS
    delay_ms: int = WATERMARK_DELAY_MS
    strict: bool = True
    max_idle_ms: int | None = None
    emit_every_ms: int | None = None
    wall_clock_timeout_ms: int | None = None

    def __post_init__(self) -> None:
        if self.size_ms < 1 or self.delay_ms < 0 or self.step_ms % self.size_ms:
            raise ValueError(
                f"sizes must be positive and nest, and the delay not negative: {self}"
            )

    @property
    def step_ms(self) -> int:
        """The interval between the boundaries at which windows are emitted."""
        return self.emit_every_ms or self.size_ms

    def boundary_ms(self, watermark_ms: int | None) -> int:
        """Return the cutoff for this watermark; windows that start before it are final."""
        if watermark_ms is None:
            return MIN_TIMESTAMP_MS
        aligned_ms = watermark_ms - watermark_ms % self.step_ms
        return aligned_ms if self.strict else aligned_ms + self.step_ms
