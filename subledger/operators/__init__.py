"""DataFrame-in, DataFrame-out operators. None of them reads or writes
storage; the jobs in ``subledger.plans`` do."""
