"""Weather observations checked against a plain-Python reading of the landed documents."""

import datetime as dt
import json
import math

import pytest

from wattgrid.plans import weather

FIELDS = ["lat", "lon", "main", "description", "temp", "feels_like", "temp_min", "temp_max", "pressure",
          "humidity", "wind_speed", "wind_deg", "rain", "clouds"]


def _num(v):
    return None if v is None else float(v)


def _observation(doc):
    clock = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=doc["dt"] + (doc.get("timezone") or 0))
    first = (doc.get("weather") or [{}])[0]
    main, wind = doc.get("main") or {}, doc.get("wind") or {}
    return {
        "date": clock.date(), "time": clock.strftime("%H:%M:%S"),
        "period": clock.hour * 2 + clock.minute // 30 + 1,
        "lat": _num((doc.get("coord") or {}).get("lat")), "lon": _num((doc.get("coord") or {}).get("lon")),
        "main": first.get("main"), "description": first.get("description"),
        "temp": _num(main.get("temp")), "feels_like": _num(main.get("feels_like")),
        "temp_min": _num(main.get("temp_min")), "temp_max": _num(main.get("temp_max")),
        "pressure": _num(main.get("pressure")), "humidity": _num(main.get("humidity")),
        "wind_speed": _num(wind.get("speed")), "wind_deg": _num(wind.get("deg")),
        "rain": _num((doc.get("rain") or {}).get("1h", 0.0)), "clouds": _num((doc.get("clouds") or {}).get("all")),
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_observations(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    raw = spark.read.parquet(f"{base}/weather_raw.parquet").collect()
    best = {}
    for r in raw:
        if r.feed != "current" or r.status != 200:
            continue
        try:
            doc = json.loads(r.body)
            obs = _observation(doc)
        except (ValueError, TypeError, KeyError):
            continue
        key = (r.site, obs["date"], obs["time"])
        rank = (r.fetched_at, r.payload_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, obs)
    got = {(r.site, r.date, r.time): r.asDict() for r in weather.ingest_weather_observations(spark, base).collect()}
    assert set(got) == set(best)
    for key, (_, obs) in best.items():
        row = got[key]
        assert row["period"] == obs["period"], key
        for f in FIELDS:
            a, b = row[f], obs[f]
            if isinstance(b, float) and a is not None:
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (key, f, a, b)
            else:
                assert a == b, (key, f, a, b)
