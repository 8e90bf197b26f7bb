"""Regions of the Alpine domain, by cell altitude and position.

High Alps (HA) from 1200 m, flatland (FL) below 500 m; in between the northern Alpine rim (NMR)
lies at or north of 47.0 N west of 12 E and at or north of 47.5 N from 12 E on, and the southern
rim (SMR) is the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


HIGH_ALTITUDE = 1200.0
LOW_ALTITUDE = 500.0


def region(longitude="longitude", latitude="latitude", altitude="altitude") -> Column:
    lon, lat, alt = F.col(longitude), F.col(latitude), F.col(altitude)
    north = ((lon < 12) & (lat >= 47.0)) | ((lon >= 12) & (lat >= 47.5))
    return (
        F.when(F.isnan(alt), None)
        .when(alt >= HIGH_ALTITUDE, "HA")
        .when(alt < LOW_ALTITUDE, "FL")
        .when(north, "NMR")
        .when(alt.isNotNull(), "SMR")
    )
