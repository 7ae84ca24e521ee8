"""Vector geometry, Hermite interpolation and stand-in circular tracks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Gravitational parameter of the Earth used by the stand-in tracks, km^3/s^2.
EARTH_MU_KM3_S2 = 398600.8


def norm3(dx: Column, dy: Column, dz: Column) -> Column:
    """Euclidean norm of a 3-vector; null or NaN when a component is."""
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def hermite_basis(s: Column) -> dict[str, Column]:
    """Cubic Hermite basis at fraction ``s`` of an interval, and its derivatives.

    With interval length ``h``, end positions ``p0, p1`` and end velocities
    ``v0, v1``: position = h00 p0 + h10 h v0 + h01 p1 + h11 h v1, and velocity
    = (d00 p0 + d10 h v0 + d01 p1 + d11 h v1) / h.
    """
    s2 = s * s
    s3 = s2 * s
    return {
        "h00": F.lit(2.0) * s3 - F.lit(3.0) * s2 + F.lit(1.0),
        "h10": s3 - F.lit(2.0) * s2 + s,
        "h01": F.lit(-2.0) * s3 + F.lit(3.0) * s2,
        "h11": s3 - s2,
        "d00": F.lit(6.0) * s2 - F.lit(6.0) * s,
        "d10": F.lit(3.0) * s2 - F.lit(4.0) * s + F.lit(1.0),
        "d01": F.lit(-6.0) * s2 + F.lit(6.0) * s,
        "d11": F.lit(3.0) * s2 - F.lit(2.0) * s,
    }


def circular_track(t_seconds: Column, epoch_offset_s: Column, mean_motion: Column,
                   inclination_deg: Column, raan_deg: Column, arg_perigee_deg: Column,
                   mean_anomaly_deg: Column) -> dict[str, Column]:
    """Position and velocity on a stand-in circular orbit.

    This is test geometry, not an orbit model: a circle of the radius that
    the mean motion implies, tilted by inclination and RAAN, with the phase
    ``u = arg_perigee + mean_anomaly`` at the element epoch. ``t_seconds`` and
    ``epoch_offset_s`` count seconds from the same anchor.
    """
    w = mean_motion * F.lit(2.0) * F.lit(math.pi) / F.lit(86400.0)
    a = F.cbrt(F.lit(EARTH_MU_KM3_S2) / (w * w))
    u = F.radians(arg_perigee_deg + mean_anomaly_deg) + w * (t_seconds - epoch_offset_s)
    i = F.radians(inclination_deg)
    o = F.radians(raan_deg)
    cos_u, sin_u = F.cos(u), F.sin(u)
    cos_o, sin_o = F.cos(o), F.sin(o)
    cos_i, sin_i = F.cos(i), F.sin(i)
    aw = a * w
    return {
        "x_km": a * (cos_o * cos_u - sin_o * sin_u * cos_i),
        "y_km": a * (sin_o * cos_u + cos_o * sin_u * cos_i),
        "z_km": a * sin_u * sin_i,
        "vx_km_s": aw * (-cos_o * sin_u - sin_o * cos_u * cos_i),
        "vy_km_s": aw * (-sin_o * sin_u + cos_o * cos_u * cos_i),
        "vz_km_s": aw * cos_u * sin_i,
    }


def is_finite(col: Column) -> Column:
    """True when a double is neither null nor NaN (Spark orders NaN above all numbers)."""
    return col.isNotNull() & ~F.isnan(col)
