"""Feed files made up for streaming tests, written with increasing modification times."""

from __future__ import annotations

import os

import oracles


def record(date: str, hour: str, text: str, user: str = "u") -> str:
    q = text.replace('"', '""')
    return f'{date},"{hour}","{q}","app","{user}",""'


def write_file(folder: str, name: str, lines: list[str], mtime: float) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + ("\n" if lines else ""))
    ns = int(mtime * 1_000_000_000)
    os.utime(path, ns=(ns, ns))


def parsed(lines: list[str]) -> list[tuple]:
    good, _ = oracles.good_and_bad("\n".join(lines) + "\n")
    return good


# Files in arrival order: out-of-order event times, late posts, untagged posts,
# a repeated record, a broken record and an empty file.
PACED = [
    ("f01.csv", [record("2024-01-01", "10:05", "#a opening"), record("2024-01-01", "10:35:10", "#a #b")]),
    ("f02.csv", [record("2024-01-01", "15:00", "no tags here")]),
    ("f03.csv", [record("2024-01-01", "11:10", "#c"), record("2024-01-01", "8:59", "#old #a")]),
    ("f04.csv", [record("2024-01-01", "10:40", "#a late"), record("2024-01-01", "9:00", "#z"),
                 record("2024-01-01", "25:00", "#bad_time")]),
    ("f05.csv", []),
    ("f06.csv", [record("2024-01-01", "13:00", "#end #a"), record("2024-01-01", "12:20", "#b #b"),
                 '2024-01-01,"12:21","broken #x']),
    ("f07.csv", [record("2024-01-01", "12:50", "#c"), record("2024-01-01", "11:59", "#a"),
                 record("2024-01-01", "13:00", "#end #a")]),
    ("f08.csv", [record("2024-01-02", "0:05", "#next day"), record("2024-01-01", "23:30", "#a")]),
]


def stage(folder: str, files=PACED, start: float = 1_700_000_000.0) -> None:
    for i, (name, lines) in enumerate(files):
        write_file(folder, name, lines, start + 60 * i)


def oracle_files(files=PACED) -> list[tuple[str, list[tuple]]]:
    return [(name, parsed(lines)) for name, lines in files]
