"""The jobs: reports, rules, derivations, audits and table maintenance."""
