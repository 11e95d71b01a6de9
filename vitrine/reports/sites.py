"""Where a local distribution centre would stand closest to a state's orders.

Orders are first counted per zip prefix, so what a state's search receives is bounded by the number of prefixes, however many
orders there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.marts.enriched import delivered

EARTH_KM = 6371.0
STEPS = 500
SCHEMA = "customer_state string, orders long, lat double, lng double, mean_km double"


def _on_sphere(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Unit vectors of points in degrees."""
    lat, lng = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1)


def _angles(points: np.ndarray, site: np.ndarray) -> np.ndarray:
    """Great-circle distances from `site`, exact for near points too."""
    return np.arctan2(np.linalg.norm(np.cross(points, site), axis=-1), points @ site)


def closest_site(lat: np.ndarray, lng: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """The point with the smallest weighted mean distance to the given ones: latitude, longitude and that distance in km.

    Weiszfeld's iteration on the sphere: from the best of the heaviest points and the centre, move towards every point by a
    weight that falls with its distance, until the steps vanish.
    """
    points, share = _on_sphere(lat, lng), weight / weight.sum()
    mean = lambda site: float(_angles(points, site) @ share)
    centre = share @ points
    starts = [*points[np.argsort(-weight)[:50]], centre / max(np.linalg.norm(centre), 1e-12)]
    site = best = min(starts, key=mean)
    for _ in range(STEPS):
        angles = np.maximum(_angles(points, site), 1e-9)
        towards = points - (points @ site)[:, None] * site  # in the plane that touches the sphere at the site
        pull = share / angles
        step = (pull * angles / np.maximum(np.sin(angles), 1e-9)) @ towards / pull.sum()
        length = np.linalg.norm(step)
        if length < 1e-10:
            break
        site = np.cos(length) * site + np.sin(length) * step / length
        best = min(best, site, key=mean)
    return float(np.degrees(np.arcsin(np.clip(best[2], -1, 1)))), float(np.degrees(np.arctan2(best[1], best[0]))), mean(best) * EARTH_KM


def distribution_centre_sites(states: DataFrame, enriched: DataFrame, customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """The best site for the delivered orders of each state in `states`, by the centroid of the customer's zip prefix.

    Orders without a located prefix don't count; a state without any other has no row.
    """
    zips = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
    orders = delivered(enriched).join(states.select("customer_state"), "customer_state", "left_semi").select("customer_id", "customer_state")
    counted = orders.join(zips, "customer_id").groupBy("customer_state", "zip_code_prefix").agg(F.count(F.lit(1)).alias("orders"))
    located = counted.join(centroids.where("lat IS NOT NULL AND lng IS NOT NULL"), "zip_code_prefix")

    def site(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("zip_code_prefix")
        found = closest_site(*(part[c].to_numpy(float) for c in ("lat", "lng", "orders")))
        return pd.DataFrame([(part["customer_state"].iloc[0], int(part["orders"].sum()), *found)], columns=["customer_state", "orders", "lat", "lng", "mean_km"])

    needed = located.select("customer_state", "zip_code_prefix", "orders", "lat", "lng")
    return needed.groupBy("customer_state").applyInPandas(site, SCHEMA)
