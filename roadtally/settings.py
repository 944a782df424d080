"""Deployment-specific settings, loaded from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from roadtally.errors import InvalidRequest


@dataclass(frozen=True)
class Settings:
    """Endpoints, request limits, retry policy and attribution. Feeds without an endpoint are not fetched."""

    catalog_url: str | None = None
    archive_base_url: str = "https://opendata.example.invalid"
    api_url: str | None = None
    api_layers: Mapping[str, str] = field(default_factory=dict)
    max_parallel_requests: int = 4
    attempts: int = 3
    retry_delay_s: float = 10
    timeout_s: float = 300
    attribution: Sequence[str] = (
        "出典: 警察の断面交通量情報（加工して作成）",
        "出典: 国土交通省の交通量データ（参考値、加工して作成）",
        "計測地点の位置: 購入データ（再配布不可）",
    )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file, using defaults for missing keys and rejecting unknown keys."""
        with open(path, "rb") as stream:
            config = tomllib.load(stream)
        unknown_keys = sorted(set(config) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise InvalidRequest(
                f"unknown settings in {path}: {', '.join(unknown_keys)}"
            )
        return cls(**config)
