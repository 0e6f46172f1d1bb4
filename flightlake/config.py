"""Job parameters shared across the package."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Receiver:
    """Position of the ADS-B receiver, in decimal degrees."""

    lat: float
    lon: float


# The receiver that produced the stored feed.
HOME_RECEIVER = Receiver(lat=39.5, lon=-98.3)

# A corrected position used when distances are recomputed for a moved antenna.
CORRECTED_RECEIVER = Receiver(lat=39.62, lon=-98.05)

# The receiver's own clock (generated/logged date and time) runs at UTC-5.
RECEIVER_UTC_OFFSET_HOURS = -5
