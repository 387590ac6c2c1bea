"""Program rules: level bands, letters, course categories and award codes.

Every value that decides who earns what lives here, in one frozen place, so
that a job is a function of its inputs and these presets. The ESOL and ABE
presets share one level-gain pipeline and differ only in these values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

DEFAULT_TERM = 20171
OPEN_END_TERM = 99999

# Course categories (ICS numbers) of the programs.
ICS_ESOL = ("13204",)
ICS_ABE = ("13104", "13201", "13202", "13203")
ICS_AHS = "13202"

# ESOL catalog level codes that are not initial levels (H, K, L, M, X).
ESOL_EXCLUDED_LEVELS = ("H", "K", "L", "M", "X")

# ESOL level codes B..G decode to levels 0..5; any other code is level 0.
ESOL_LEVEL_CODES = ("B", "C", "D", "E", "F", "G")

# Award codes (CIP) of the five rules.
CIP_ESOL = "1532010300"
CIP_ABE = "1532010200"
CIP_AHS = "1532010202"
CIP_APPRENTICESHIP = "1533010200"
CIP_WORKPLACE = "1532010303"

# Letter meaning "no award" in state reports.
NO_AWARD_LETTER = "Z"


@dataclass(frozen=True)
class Band:
    """One educational functioning level: scores strictly inside (lower, upper)."""

    level: int
    lower: Decimal
    upper: Decimal


# CASAS scale-score bands of ESOL levels 0..5 and the letter each level earns.
ESOL_BANDS = (
    Band(0, Decimal("0"), Decimal("179")),
    Band(1, Decimal("180"), Decimal("190")),
    Band(2, Decimal("191"), Decimal("200")),
    Band(3, Decimal("201"), Decimal("210")),
    Band(4, Decimal("211"), Decimal("220")),
    Band(5, Decimal("221"), Decimal("235")),
)
ESOL_LETTERS = ("A", "B", "C", "D", "E", "F")

# TABE grade-level bands of ABE levels 0..3.
ABE_BANDS = (
    Band(0, Decimal("0"), Decimal("1.9")),
    Band(1, Decimal("2.0"), Decimal("3.9")),
    Band(2, Decimal("4.0"), Decimal("5.9")),
    Band(3, Decimal("6.0"), Decimal("8.9")),
)
# ABE letters of levels 0..3 per subject: math, reading, language.
ABE_LETTERS = {
    "MA": ("A", "B", "C", "D"),
    "RE": ("E", "F", "G", "H"),
    "LA": ("J", "K", "M", "N"),
}


@dataclass(frozen=True)
class GainProgram:
    """Rules of one level-gain program (ESOL or ABE)."""

    name: str
    cip_code: str
    bands: tuple[Band, ...]
    # Letters of levels 0, 1, ... per subject; None where the program has no subjects.
    letters: tuple[tuple[str | None, tuple[str, ...]], ...]
    pretest_months: int
    window_start: str  # "history_position" or "own"
    spell: str  # "recent" or "gap": which rule finds the start of the current enrollment
    edges_qualify: bool = False  # whether a pretest on a bound of the band qualifies


ESOL = GainProgram("ESOL", CIP_ESOL, ESOL_BANDS, ((None, ESOL_LETTERS),), 11, "history_position", "recent")
ABE = GainProgram("ABE", CIP_ABE, ABE_BANDS, tuple(ABE_LETTERS.items()), 12, "own", "gap")


@dataclass(frozen=True)
class CompletionRule:
    """A course-completion rule: catalog point type, award code and label."""

    point_type: str
    cip_code: str
    program: str
    own_code: bool = False  # whether only earlier reports under this award code block an award


APPRENTICESHIP = CompletionRule("L9", CIP_APPRENTICESHIP, "L9")
WORKPLACE = CompletionRule("LE", CIP_WORKPLACE, "LE")


@dataclass(frozen=True)
class AwardRules:
    """One set of the rules that a college may change from run to run."""

    esol: GainProgram = ESOL
    abe: GainProgram = ABE
    completions: tuple[CompletionRule, ...] = (APPRENTICESHIP, WORKPLACE)


RULES = AwardRules()

# Rule changes under discussion, each of which alters one rule.
ALTERNATIVE_RULES = {
    "esol_spell": replace(RULES, esol=replace(ESOL, spell="gap")),
    "inclusive_bands": replace(RULES, esol=replace(ESOL, edges_qualify=True), abe=replace(ABE, edges_qualify=True)),
    "esol_lookback": replace(RULES, esol=replace(ESOL, pretest_months=12)),
    "completion_cip": replace(RULES, completions=tuple(replace(c, own_code=True) for c in RULES.completions)),
}


# Award load table: the seven filled columns with their widths, then the
# twelve columns the load leaves NULL, with their types.
LOAD_FILLED_WIDTHS = (
    ("STDNT_ID", 9),
    ("COMP_POINT_TY", 2),
    ("CIP_CD", 10),
    ("COMP_POINT_ID", 2),
    ("TRM_YR_RPTD", 5),
    ("APPRENTICE_YN", 1),
    ("PGM_CD", 4),
)
LOAD_UNFILLED = (
    ("ISN_ST_OCP_LCP_STDNT_A", "int"),
    ("HOLD", "int"),
    ("TRM_YR", "string"),
    ("COMPL_DT", "string"),
    ("ADD_DATE", "string"),
    ("ADD_TIME", "string"),
    ("ADD_USER_ID", "string"),
    ("ADD_PGM", "string"),
    ("MAINT_DATE", "string"),
    ("MAINT_TIME", "string"),
    ("MAINT_USER_ID", "string"),
    ("MAINT_PGM", "string"),
)
# Widths of the delivered award feed's four text fields.
FEED_WIDTHS = (("student_id", 9), ("type", 50), ("letter", 2), ("term", 5))

# Program codes of the load table.
PROGRAM_CODE_AHS = "7517"
PROGRAM_CODE_ABE = "8555"
PROGRAM_CODE_OTHER = "8500"
# Fallback award code the feed mapping gives to anything but AHS and plain ABE.
CIP_FEED_FALLBACK = "1532010301"
