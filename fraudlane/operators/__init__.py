"""DataFrame operators of the triage flow and of the fraud playbooks."""
