"""Multi-step workflows that write data: loads under each policy, exports and report refreshes."""
