"""Ordered name rules for classifying bank lines, compiled to one CASE chain.

A rule set is a list of rules tried in order; the first rule whose guard and
name test hold gives the label, and unmatched rows get the rule set's default.
Names are compared upper-cased; equality also ignores trailing spaces, while
substring tests see the name as it is. Users can pass their own rule sets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarhouse.functions.text import fold


@dataclass(frozen=True)
class NameRule:
    """One labelling rule.

    The rule matches when ``guard`` (if any) is true and the name equals one of
    ``equals`` or contains one of ``contains``; a name that contains any of
    ``unless_contains`` never matches the ``contains`` part.
    """

    label: str
    equals: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()
    unless_contains: tuple[str, ...] = ()
    guard: str | None = None
    # Additional (contains, unless_contains) alternatives.
    contains_unless: tuple[tuple[str, str], ...] = field(default=())


@dataclass(frozen=True)
class RuleSet:
    """Rules tried in order, and the label for rows no rule matches."""

    rules: tuple[NameRule, ...]
    default: str | None = None


def _any(tests: list[Column]) -> Column | None:
    out = None
    for t in tests:
        out = t if out is None else (out | t)
    return out


def rule_condition(rule: NameRule, name: Column, guards: dict[str, Column]) -> Column:
    """The condition under which ``rule`` labels a row."""
    upper = F.upper(name)
    trimmed = F.rtrim(upper)
    tests: list[Column] = []
    if rule.equals:
        tests.append(trimmed.isin(*rule.equals))
    contains = _any([upper.contains(s) for s in rule.contains])
    if contains is not None and rule.unless_contains:
        contains = contains & ~_any([upper.contains(s) for s in rule.unless_contains])
    if contains is not None:
        tests.append(contains)
    for inc, exc in rule.contains_unless:
        tests.append(upper.contains(inc) & ~upper.contains(exc))
    cond = _any(tests)
    if cond is None:
        cond = F.lit(True)
    if rule.guard is not None:
        cond = guards[rule.guard] & cond
    return cond


def compile_rules(rule_set: RuleSet, name: Column, guards: dict[str, Column]) -> Column:
    """One ``CASE WHEN`` over the rules in order; null conditions do not match."""
    expr = None
    for rule in rule_set.rules:
        cond = rule_condition(rule, name, guards)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    default = F.lit(rule_set.default).cast("string")
    return default if expr is None else expr.otherwise(default)


def is_credit(c: str | Column = "bank_transaction") -> Column:
    """Credit lines: the transaction kind is CREDIT, ignoring case and trailing spaces."""
    return fold(c) == "CREDIT"


# Transaction type: money the owners moved in themselves (cash injections)
# versus revenue. These are the deposit payer names and name fragments that
# mark an injection; they apply to credits only.
CASH_INJECTION_NAMES = (
    "MOBILE CHECK DEPOSIT",
    "DEPOSIT",
    "REAL TIME PAYMENT CREDIT",
    "ELECTRONIC DEPOSIT CASHAPP",
    "ELECTRONIC DEPOSIT CASH APP",
    "ELECTRONIC DEPOSIT JPMORGAN CHASE",
    "ELECTRONIC DEPOSIT POS PROVIDER",
    "ELECTRONIC DEPOSIT VENMO",
)
CASH_INJECTION_FRAGMENTS = (
    "ZELLE INSTANT PMT FROM CUSTOMER",
    "ZELLE STANDARD PMT FROM",
    "REAL TIME PAYMENT FROM CUSTOMER",
    "INTERNET BANKING TRANSFER DEPOSIT",
    "MOBILE BANKING TRANSFER DEPOSIT",
    "LOAN/LINE DEPOSIT",
    "CASH REWARDS REDEMPTION",
)

TRANSACTION_TYPE_RULES = RuleSet(
    rules=(NameRule("CashInjection", equals=CASH_INJECTION_NAMES,
                    contains=CASH_INJECTION_FRAGMENTS, guard="credit"),),
    default="Revenue",
)

# Revenue type: lodging payouts, event ticketing and retail card or Zelle sales.
REVENUE_TYPE_RULES = RuleSet(
    rules=(
        NameRule("Hospitality", equals=("ELECTRONIC DEPOSIT AIRBNB PAYMENTS",
                                        "ELECTRONIC DEPOSIT VRBO")),
        NameRule("Events", equals=("ELECTRONIC DEPOSIT WWW.WINERYSITE",),
                 contains=("EVENTBRITE",)),
        NameRule("Retail", guard="credit",
                 contains=("ELECTRONIC DEPOSIT BANKCARD", "ELECTRONIC DEPOSIT SQUARE INC"),
                 contains_unless=(("ZELLE INSTANT PMT", "ZELLE INSTANT PMT FROM CUSTOMER"),)),
    ),
    default=None,
)

# Sales channel of non-lodging revenue: the card processor behind the deposit.
SALES_CHANNEL_RULES = RuleSet(
    rules=(
        NameRule("WD", contains=("ELECTRONIC DEPOSIT BANKCARD",), guard="typed"),
        NameRule("Square", contains=("ELECTRONIC DEPOSIT SQUARE INC",), guard="typed"),
        NameRule("Zelle", contains=("ZELLE INSTANT PMT",), guard="typed"),
    ),
    default=None,
)
