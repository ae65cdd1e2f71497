-- The episodes of the locations that are machines.
SELECT e.*, location_name FROM $state_episodes e JOIN locations USING (location_id) WHERE is_machine
