"""Create readers for both feeds from a single league selection."""

from __future__ import annotations

from pitchframe.operators.registry import Selection, normalize_selection
from pitchframe.readers.base import Reader
from pitchframe.readers.fm import FmReader
from pitchframe.readers.sw import SwReader
from pitchframe.sources.landing import Landing


def readers_of(
    landing: Landing,
    leagues: Selection = None,
    seasons: Selection = None,
    store: bool = True,
) -> list[Reader]:
    """Create a reader for each feed that covers any of `leagues`, limited to those it covers.

    Raises ValueError if the selection is empty or includes a league that neither feed covers.
    """
    selected = normalize_selection(leagues)
    reader_classes = (FmReader, SwReader)
    if selected is None:
        return [
            reader_cls(landing, None, seasons, store=store)
            for reader_cls in reader_classes
        ]
    leagues_by_reader = {
        reader_cls: set(reader_cls(landing).available_leagues())
        for reader_cls in reader_classes
    }
    unknown = sorted(set(selected).difference(*leagues_by_reader.values()))
    if unknown or not selected:
        raise ValueError(
            f"Choose at least one league, and none that no feed offers: {unknown}."
        )
    return [
        reader_cls(
            landing,
            [league for league in selected if league in available],
            seasons,
            store=store,
        )
        for reader_cls, available in leagues_by_reader.items()
        if not available.isdisjoint(selected)
    ]
