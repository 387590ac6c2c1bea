"""Rule sets as data: named sets of award rules as columns and constant tables.

A level band that some rule set uses has a number. The bands that a score lies in are the bits of one long,
so tests are reduced once for all rule sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.config import AwardRules, GainProgram

_SCORE = "DECIMAL(6,2)"


def _text(value: str | None) -> str:
    return "CAST(NULL AS STRING)" if value is None else "'" + value.replace("'", "\\'") + "'"


class RuleSets:
    """The rules of each scenario, by name."""

    def __init__(self, rules: dict[str, AwardRules]):
        self.names, self.rules = tuple(rules), rules
        self.programs = [(name, p) for name, r in rules.items() for p in (r.esol, r.abe)]
        # A band set is the levels of one program with their bounds, and whether the bounds belong to them.
        self.band_sets = list(dict.fromkeys(self._band_set(p) for _, p in self.programs))
        self.slots = [(i, band) for i, (_, bands, *_) in enumerate(self.band_sets) for band in bands]
        if len(self.slots) > 63:
            raise ValueError("the rule sets have more than 63 level bands together")

    @staticmethod
    def _band_set(p: GainProgram) -> tuple:
        return p.name, p.bands, p.edges_qualify, p.letters

    def applied_to(self, windows: DataFrame) -> DataFrame:
        """Each class window once for each scenario, with the scenario's rules for its program.

        Adds scenario, pretest_months, window_rule and band_set, and picks the spell starts esol_start and
        abe_start from those by both spell rules.
        """
        spells = {name: (r.esol.spell, r.abe.spell) for name, r in self.rules.items()}
        rows = ", ".join(
            f"named_struct('scenario', {_text(name)}, 'rule_program', {_text(p.name)}, 'pretest_months', {p.pretest_months}, "
            f"'window_rule', {_text(p.window_start)}, 'band_set', {self.band_sets.index(self._band_set(p))}, "
            f"'esol_spell', {_text(spells[name][0])}, 'abe_spell', {_text(spells[name][1])})"
            for name, p in self.programs
        )
        each = windows.select("*", F.expr(f"inline(array({rows}))")).where("rule_program = program")
        start = lambda p: F.when(F.col(f"{p}_spell") == "gap", F.col(f"{p}_gap_start")).otherwise(F.col(f"{p}_recent_start"))
        return each.withColumns({"esol_start": start("esol"), "abe_start": start("abe")})

    def bands_of(self, score: str) -> Column:
        """The bits of the bands that a score of the row's program lies in."""
        bits = []
        for k, (i, band) in enumerate(self.slots):
            program, _, edges, _ = self.band_sets[i]
            below = "<=" if edges else "<"
            inside = f"CAST({band.lower} AS {_SCORE}) {below} {score} AND {score} {below} CAST({band.upper} AS {_SCORE})"
            bits.append(f"IF(program = '{program}' AND {inside}, {1 << k}L, 0L)")
        return F.expr(" | ".join(bits))

    def by_band(self, value: str, bits: str) -> dict[str, Column]:
        """A column for each band, which holds the value where the band's bit is set."""
        return {f"band{k}": F.expr(f"IF((shiftright({bits}, {k}) & 1) = 1, {value}, NULL)") for k in range(len(self.slots))}

    def of_own_band(self) -> Column:
        """The value that `by_band` gave for the band of a window's band_set and level."""
        cases = " ".join(f"WHEN band_set = {i} AND level = {band.level} THEN band{k}" for k, (i, band) in enumerate(self.slots))
        return F.expr(f"CASE {cases} END")

    def letters_gained(self, score: str) -> Column:
        """The letters of all levels from the window's own up whose upper bound the score exceeds."""
        steps = ", ".join(
            f"named_struct('s', {i}, 'subject', {_text(subject)}, 'level', {band.level}, 'upper', CAST({band.upper} AS {_SCORE}), "
            f"'letter', {_text(letters[band.level])})"
            for i, (_, bands, _, by_subject) in enumerate(self.band_sets)
            for subject, letters in by_subject
            for band in bands
        )
        passed = f"x.s = band_set AND x.subject <=> subject AND x.level >= level AND x.upper < {score}"
        return F.expr(f"transform(filter(array({steps}), x -> {passed}), x -> x.letter)")

    def cip_code(self) -> Column:
        """The award code of a window's scenario and program."""
        return self._by_scenario(lambda p: _text(p.cip_code))

    def _by_scenario(self, value: Callable[[GainProgram], str]) -> Column:
        cases = " ".join(f"WHEN scenario = {_text(name)} AND program = '{p.name}' THEN {value(p)}" for name, p in self.programs)
        return F.expr(f"CASE {cases} END")

    def completion_letters(self, catalog: DataFrame) -> DataFrame:
        """The letters that each course earns under each scenario's completion rules."""
        rows = ", ".join(
            f"named_struct('scenario', {_text(name)}, 'program', {_text(c.program)}, 'rule_type', {_text(c.point_type)}, "
            f"'rule_code', {_text(c.cip_code)}, 'own_code', {str(c.own_code).lower()})"
            for name, r in self.rules.items()
            for c in r.completions
        )
        letters = catalog.where(F.col("letter").isNotNull()).select("*", F.expr(f"inline(array({rows}))"))
        return letters.where("point_type = rule_type AND cip_code = rule_code").select(
            "course_id", "scenario", "program", "cip_code", "letter", "own_code"
        ).distinct()
