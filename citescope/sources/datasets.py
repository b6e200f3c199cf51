"""Versioned Parquet or CSV datasets with atomic commits.

Spark's `overwrite` empties a folder before it writes, so a failed load would lose the table. Here each write goes
to a new folder under `data/` and becomes visible only once a numbered manifest under `versions/` lists it. Readers
use the latest version. A manifest groups its folders by *slice*, a logical partition (a country, market, day or
batch), so overwriting some slices leaves the files of the others untouched.

Superseded folders are never deleted, since a reader may still be using them; `unused_folders` lists them.
"""

import json
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from citescope.errors import ConcurrentWriteError, SchemaMismatchError, UsageError
from citescope.sources.csv_files import csv_writer, read_csv
from citescope.sources.storage import Location, OwnFolder

# The partition column that assigns rows to slices. It is not stored; without it, all rows go to a single slice.
SLICE = "slice"
_ALL_SLICES = "*"

# Once twice this many manifests accumulate, the older half is archived, so finding the latest stays cheap.
_LISTED_VERSIONS = 16

# Takes the names of the slices in a write and returns the slices whose existing rows should be dropped.
ReplacedSliceSelector = Callable[[Collection[str]], Collection[str]]


@dataclass(frozen=True)
class Version:
    """A snapshot of a dataset. `notes` is writer-defined metadata, committed together with the data."""

    number: int = 0
    schema: dict | None = None
    slices: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def entries(self) -> Iterator[tuple[str, str]]:
        """Iterate over (slice name, folder) pairs, ordered by slice name."""
        return (
            (name, folder)
            for name in sorted(self.slices)
            for folder in self.slices[name]
        )


@dataclass(frozen=True)
class PendingChange:
    """A staged write that is not visible to readers until it is committed."""

    dataset: "Dataset"
    version: Version
    folder: OwnFolder

    def read(self) -> DataFrame:
        """Read the dataset with this change applied. Consume the DataFrame before committing."""
        return self.dataset._read(self.version)

    def commit(self, notes: dict | None = None) -> None:
        self.dataset._commit(
            self.version if notes is None else replace(self.version, notes=notes)
        )
        self.dataset._written.append(self.folder)

    def discard(self) -> None:
        self.folder.remove()


class Dataset:
    def __init__(self, location: Location, is_csv: bool = False, **options: str):
        """`options` are passed to the Parquet writer."""
        self.location = location
        self.is_csv = is_csv
        self._options = options
        self._written: list[OwnFolder] = []

    def version(self) -> Version:
        manifest_names = (self.location / "versions").names()
        return self._version(
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def exists(self) -> bool:
        return self.version().schema is not None

    def folders(self, slices: Collection[str] | None = None) -> list[str]:
        """Return the data folder paths of the current version."""
        return self._folders(self.version(), slices)

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference, for a retention job to delete between runs."""
        data_dir = self.location / "data"
        referenced = {
            folder.removeprefix(f"{data_dir}/").split("/")[0]
            for folder in self.folders()
        }
        return [
            str(data_dir / name) for name in data_dir.names() if name not in referenced
        ]

    def read(self, slices: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of some or all slices, unaffected by later writes. CSV columns are read as strings."""
        return self._read(self.version(), slices)

    def create(self, schema: str) -> None:
        """Create an empty dataset if it does not exist."""
        current = self.version()
        if current.schema is None:
            self._commit(
                Version(current.number, StructType.fromDDL(schema).jsonValue())
            )

    def prepare(
        self,
        df: DataFrame,
        slice_selector: ReplacedSliceSelector | None = None,
        notes: dict | None = None,
    ) -> PendingChange:
        """Stage an overwrite of the selected slices or, by default, of the whole dataset and its notes."""
        if slice_selector:
            self.check_layout(df)
        base = self.version() if slice_selector else Version(self.version().number)
        folder = (self.location / "data").new_folder()
        try:
            written_slices = self._save(df, folder)
        except Exception:
            folder.remove()
            raise
        replaced_slices = (
            slice_selector(written_slices.keys()) if slice_selector else ()
        )
        slices = {
            name: folders
            for name, folders in base.slices.items()
            if name not in replaced_slices
        }
        slices |= {
            name: [*slices.get(name, ()), path] for name, path in written_slices.items()
        }
        schema = df.drop(SLICE).schema.jsonValue()
        return PendingChange(
            self,
            Version(
                base.number, schema, slices, base.notes if notes is None else notes
            ),
            folder,
        )

    def replace(
        self,
        df: DataFrame,
        notes: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole dataset. `check` validates the staged rows and can abort the write by raising."""
        change = self.prepare(df, notes=notes)
        try:
            if check:
                check(change.read())
        except Exception:
            change.discard()
            raise
        change.commit()

    def replace_slices(
        self, df: DataFrame, notes: dict | None = None, add_to: Collection[str] = ()
    ) -> None:
        """Overwrite only the slices present in `df`. Slices listed in `add_to` are appended to instead."""
        self.prepare(
            df, lambda written_slices: set(written_slices).difference(add_to), notes
        ).commit()

    def check_layout(self, df: DataFrame) -> None:
        """Raise if the column names, column order or (for Parquet) types differ from the stored schema."""
        if schema := self.version().schema:
            expected = self._layout(StructType.fromJson(schema))
            actual = self._layout(df.drop(SLICE).schema)
            if expected != actual:
                raise SchemaMismatchError(
                    f"{self.location} holds {expected}, not {actual}"
                )

    def drop_slices(self, names: Collection[str], notes: dict | None = None) -> None:
        """Drop the named slices if they exist. If `notes` is given, replace the notes in the same commit."""
        current = self.version()
        remaining = {
            name: folders
            for name, folders in current.slices.items()
            if name not in names
        }
        if (
            updated := replace(
                current,
                slices=remaining,
                notes=current.notes if notes is None else notes,
            )
        ) != current:
            self._commit(updated)

    def clear(self) -> None:
        """Reset the dataset, including its notes. Folders written by this instance are deleted on application exit."""
        self._commit(Version(self.version().number))
        while self._written:
            self._written.pop().remove_on_exit()

    def _layout(self, schema: StructType) -> list[str]:
        return (
            schema.names
            if self.is_csv
            else [column.simpleString() for column in schema]
        )

    def _listing(self, version_number: int, folder: str = "versions") -> Location:
        return self.location / folder / f"{version_number:010d}.json"

    def _version(self, version_number: int) -> Version:
        return (
            Version(**json.loads(self._listing(version_number).read_text()))
            if version_number
            else Version()
        )

    def _folders(self, version: Version, slices: Collection[str] | None) -> list[str]:
        selected = (
            folder
            for name, folder in version.entries()
            if slices is None or name in slices
        )
        return [f"{self.location}/data/{folder}" for folder in selected]

    def _read(
        self, version: Version, slices: Collection[str] | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise UsageError(f"Nothing has been written to {self.location}")
        schema = StructType.fromJson(version.schema)
        folders = self._folders(version, slices)
        if self.is_csv:
            return read_csv(self.location.spark, folders, schema.names, keep_empty=True)
        return self.location.spark.read.schema(schema).parquet(*folders)

    def _save(self, df: DataFrame, folder: OwnFolder) -> dict[str, str]:
        """Write the DataFrame and return the folder of each slice, relative to `data/`."""
        writer = (
            csv_writer(df)
            if self.is_csv
            else df.write.format("parquet").options(**self._options)
        )
        if SLICE not in df.columns:
            writer.save(folder.path)
            return {_ALL_SLICES: folder.name}
        writer.partitionBy(SLICE).save(folder.path)
        return {
            unquote(name.partition("=")[2]): f"{folder.name}/{name}"
            for name in folder.names()
        }

    def _commit(self, pending: Version) -> None:
        version_number = pending.number + 1
        manifest_json = json.dumps(
            asdict(replace(pending, number=version_number)), indent=1
        )
        if self._listing(version_number, "archive").exists() or not self._listing(
            version_number
        ).create_text(manifest_json):
            raise ConcurrentWriteError(
                f"{self.location} was changed by another writer; run the job again"
            )
        if version_number % _LISTED_VERSIONS == 0:
            for name in (self.location / "versions").names()[:-_LISTED_VERSIONS]:
                (self.location / "versions" / name).move_to(
                    self.location / "archive" / name
                )


class PublishedDataset(Dataset):
    """A dataset that external tools read from a fixed `path`, which contains only the current version's files.

    A commit moves superseded folders back under `data/` and new ones to the published path. No files are copied,
    and nothing moves until all rows are written and validated. If the moves are interrupted, `read` still finds
    every folder, and the next commit completes them. A DataFrame becomes invalid once its folders are superseded.
    """

    def __init__(
        self,
        location: Location,
        is_csv: bool = False,
        path_of: Callable[[str], Location] | None = None,
    ):
        """If given, `path_of` maps each slice to its own fixed path, and each slice must be written in full."""
        super().__init__(location, is_csv)
        self.path = location / "current"
        self._path_of = path_of

    def _place(self, slice_name: str, folder: str) -> Location:
        if self._path_of:
            return self._path_of(slice_name)
        write_id, _, subfolder = folder.partition("/")
        return self.path / f"{subfolder or f'{SLICE}=all'}-{write_id[:12]}"

    def _receipt(self, version_number: int) -> Location:
        return self.location / "archive" / f"{version_number:010d}.placed"

    def _folders(self, version: Version, slices: Collection[str] | None) -> list[str]:
        # An uncommitted change still has the number of its base version.
        committed = set(self._version(version.number).entries())
        all_published = self._receipt(version.number).exists()

        def resolve_path(name: str, folder: str) -> str:
            data_path = self.location / "data" / folder
            is_published = (name, folder) in committed and (
                all_published or not data_path.exists()
            )
            return str(self._place(name, folder) if is_published else data_path)

        return [
            resolve_path(name, folder)
            for name, folder in version.entries()
            if slices is None or name in slices
        ]

    def _commit(self, pending: Version) -> None:
        self._move_into_place(pending.number)
        super()._commit(pending)
        self._move_into_place(pending.number + 1)

    def _move_into_place(self, version_number: int) -> None:
        if not version_number or self._receipt(version_number).exists():
            return
        old_entries, new_entries = (
            set(self._version(n).entries())
            for n in (version_number - 1, version_number)
        )
        for name, folder in old_entries - new_entries:
            if not (data_path := self.location / "data" / folder).exists():
                self._place(name, folder).move_to(data_path)
        for name, folder in new_entries - old_entries:
            if (data_path := self.location / "data" / folder).exists():
                data_path.move_to(self._place(name, folder))
        self._receipt(version_number).make_folder()
